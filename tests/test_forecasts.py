"""Forecasts of output and charging time: accuracy against simple guesses, and blindness to what comes later."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from solvolt.operators import charge_time, day_ahead
from solvolt.plans import charging, forecasts, solar


def test_days_are_split_in_order():
    days = [dt.date(2024, 7, k) for k in (1, 2, 4, 5, 6, 9)]
    assert day_ahead.split_days(days) == (days[:4], [*days[4:], dt.date(2024, 7, 10)])
    assert day_ahead.split_days([]) == ([], [])


def test_day_ahead_beats_repeating_the_day_before(spark, sf_small):
    got = forecasts.day_ahead_forecast(spark, sf_small).toPandas()
    power = solar.ingest_generation(spark, sf_small).toPandas()
    days = sorted(set((power["ts"] - pd.Timedelta(hours=1)).dt.date))
    forecast_days = [*days[len(days) * 80 // 100 :], days[-1] + dt.timedelta(days=1)]
    assert len(got) == len(forecast_days) * 24 * power["plant"].nunique() and not got.duplicated(["plant", "ts"]).any()
    assert set((got["ts"] - pd.Timedelta(hours=1)).dt.date) == set(forecast_days)
    assert got["predicted"].notna().all() and (got["predicted"] >= 0).all()
    before = power.assign(ts=power["ts"] + pd.Timedelta(hours=24))[["plant", "ts", "power_mwh"]]
    both = got.merge(before, on=["plant", "ts"]).dropna()
    assert (both["actual"] - both["predicted"]).abs().mean() < 0.9 * (both["actual"] - both["power_mwh"]).abs().mean()


def test_terms_of_a_day_ignore_that_day(spark, sf_small):
    generation, weather, sites = solar.ingest_generation(spark, sf_small), solar.ingest_weather(spark, sf_small), spark.read.parquet(f"{sf_small}/plant_sites.parquet")
    day = dt.date(2025, 5, 1)
    days = [day - dt.timedelta(days=k) for k in range(9, -1, -1)]
    later = day_ahead.day_of(F.col("ts")) >= F.lit(day)
    changed = generation.withColumn("power_mwh", F.when(later, 99.0).otherwise(F.col("power_mwh")))
    other_sky = weather.withColumn("cloud_tenths", F.when(later, 3.0).otherwise(F.col("cloud_tenths")))
    terms = [
        day_ahead.day_terms(g, w, sites, days).where(F.col("day") == F.lit(day)).select("plant", "ts", *day_ahead.TERMS).toPandas().sort_values(["plant", "ts"], ignore_index=True)
        for g, w in ((generation, weather), (changed, other_sky))
    ]
    pd.testing.assert_frame_equal(*terms)
    assert (terms[0]["yesterday"] > 0).any() and (terms[0]["clouded_sun"] > 0).any()


def test_charging_time_beats_the_mean(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = forecasts.charging_time_forecast(spark, folder).toPandas()
    samples = charging.charge_log_analysis(spark, folder).select("session_id", "seq", "ts", "time_s", "state").toPandas()
    starts = samples.sort_values("seq").groupby("session_id")["ts"].first().reset_index().sort_values(["ts", "session_id"])
    early = set(starts["session_id"][: len(starts) * 80 // 100])
    running = samples[samples["state"].isin(charge_time.CHARGING)]
    assert len(got) == (~running["session_id"].isin(early)).sum() and not set(got["session_id"]) & early
    full = samples[samples["state"] == "FULL"].sort_values("seq").groupby("session_id")["time_s"].first()
    left = running["session_id"].map(full) - running["time_s"]
    mean = left[running["session_id"].isin(early)].mean()
    known = got.dropna(subset=["actual_s"])
    assert got["predicted_s"].notna().all() and (got["predicted_s"] >= 0).all()
    assert (known["actual_s"] - known["predicted_s"]).abs().mean() < 0.7 * (known["actual_s"] - mean).abs().mean()


def test_no_session_gets_full(spark):
    rows = [(1, 0, dt.datetime(2024, 7, 1), 0.0, 1.0, 0.0, 2.2, 0.5, "CHARGING_CC")]
    table = spark.createDataFrame(rows, "session_id long, seq long, ts timestamp, time_s double, current_a double, max_current_a double, capacity_ah double, estimated_soc double, state string")
    terms = charge_time.time_terms(table)
    model = forecasts.fit_weights(terms.where("actual_s IS NOT NULL"), charge_time.TERMS, "unused")
    (row,) = forecasts.expected(terms, model).collect()
    # Half of 2.2 Ah at the usual 1.1 A takes an hour.
    assert model is None and row["expected"] is None and row["missing_rising"] == pytest.approx(3600)
    assert [r["early"] for r in charge_time.early_sessions(table).collect()] == [False]


def test_early_sessions_break_ties_by_id(spark):
    start = dt.datetime(2024, 7, 1)
    rows = [(k, seq, start + dt.timedelta(days=day, seconds=seq)) for k, day in ((5, 0), (4, 0), (3, 1), (2, 1), (1, 1)) for seq in range(2)]
    got = charge_time.early_sessions(spark.createDataFrame(rows, "session_id long, seq long, ts timestamp")).collect()
    assert {r["session_id"] for r in got if r["early"]} == {5, 4, 1, 2}


def test_samples_are_not_shuffled_to_meet_few_sessions(spark):
    columns = {c: F.col("id").cast("double") for c in ("time_s", "current_a", "max_current_a", "capacity_ah", "estimated_soc")}
    fixed = {"session_id": F.col("id") % 3, "seq": F.col("id"), "ts": F.timestamp_seconds("id"), "state": F.when(F.col("id") < 1_900_000, "CHARGING_CC").otherwise("FULL")}
    samples = spark.range(2_000_000).select(*[value.alias(name) for name, value in (columns | fixed).items()])
    rows = charge_time.time_terms(samples).join(charge_time.early_sessions(samples), "session_id")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan


def test_saved_weights_forecast_new_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, 0.0, 0.0, 2.0), (0.0, 1.0, 0.0, 3.0), (2.0, 1.0, 0.0, 7.0)], "a double, b double, never double, target double")
    path = forecasts.fit_weights(rows, ["a", "b", "never"], str(tmp_path / "model"))
    new = spark.createDataFrame([(1.0, 1.0, 5.0), (-9.0, 0.0, 0.0)], "a double, b double, never double")
    assert [r["expected"] for r in forecasts.expected(new, path).collect()] == pytest.approx([5.0, 0.0])
