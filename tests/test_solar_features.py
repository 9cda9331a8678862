"""Solar operators on short made-up series, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from solvolt.operators import features as feat
from solvolt.operators import plant_events
from solvolt.plans import solar

START = dt.datetime(2024, 6, 17)
SITE = "plant string, station_id long, latitude double, longitude double, altitude_m double, tz string, linke_turbidity double, capacity_mw double"
SITES = [("P", 1, 35.19, 128.08, 30.0, "Asia/Seoul", None, 2.0)]


def hour(k: int) -> dt.datetime:
    return START + dt.timedelta(hours=k)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(SITES, SITE)


@pytest.fixture(scope="module")
def hourly(spark):
    """200 hours with the power 100, 101, ...; at two noons the plant stands still or the sky is black."""
    rows = [("P", hour(k), 100.0 + k, 20.0, 50.0, 5.0, 2.8, 1.0) for k in range(200)]
    rows[36] = ("P", hour(36), 0.5, 20.0, 50.0, 5.0, 2.8, 1.0)
    rows[60] = ("P", hour(60), 160.0, 20.0, 50.0, 5.0, 0.1, 1.0)
    columns = ", ".join(f"{name} double" for name in feat.SERIES_VALUES)
    order = dict(power_mwh=2, temp_c=3, humidity_pct=4, cloud_tenths=5, irradiance_mj=6, sunshine_hr=7)
    made = [(r[0], r[1], *[r[order[name]] for name in feat.SERIES_VALUES]) for r in rows]
    return spark.createDataFrame(made, f"plant string, ts timestamp_ntz, {columns}").withColumn("row_index", F.lit(0))


def test_sun_and_clear_sky_at_the_solstices(spark, sites):
    noons = [dt.datetime(2024, 6, 21, 12, 29), dt.datetime(2024, 12, 21, 12, 26), dt.datetime(2024, 6, 21, 0, 0)]
    rows = feat.add_sun(spark.createDataFrame([("P", t) for t in noons], "plant string, ts timestamp_ntz"), sites).orderBy("ts").collect()
    night, summer, winter = rows
    assert (summer.solar_altitude, winter.solar_altitude) == pytest.approx((78.25, 31.40), abs=0.05)
    assert (summer.clearsky_ghi, winter.clearsky_ghi) == pytest.approx((998, 511), abs=2)
    assert summer.solar_azimuth == pytest.approx(180, abs=3) and night.solar_altitude < 0 and night.clearsky_ghi == 0


def test_outlier_rules_and_counts(spark, hourly, sites):
    flagged = feat.add_outlier_flags(feat.enriched_series(hourly, sites))
    hits = {r.ts: (r.outage, r.low_clearness) for r in flagged.where("outlier").collect()}
    assert hits == {hour(36): (True, False), hour(60): (False, True)}
    assert feat.drop_outliers(flagged).count() == 198
    edge = spark.createDataFrame([(200.0, 0.0, 1.0), (201.0, 1.0, 1.0), (201.0, 0.9, 1.0), (600.0, 9.0, 0.1), (601.0, 9.0, 0.25), (601.0, 9.0, 0.24), (900.0, None, None)], "clearsky_ghi double, power_mwh double, clearness_index double")
    assert [(r.outage, r.low_clearness) for r in feat.add_outlier_flags(edge).collect()] == [(False, False), (False, False), (True, False), (False, False), (False, False), (False, True), (False, False)]


def test_features_skip_outliers_but_see_blocked_hours(spark, hourly, sites):
    blocked = spark.createDataFrame([(hour(180), "made up"), (hour(180), "again")], "ts timestamp_ntz, note string")
    table = {r.ts: r for r in feat.feature_table(hourly, sites, blocked).collect()}
    # 198 hours survive, the first 168 lack a lag, and one is blocked.
    assert len(table) == 198 - 168 - 1 and min(table) == hour(170) and hour(180) not in table
    row, late = table[hour(181)], table[hour(199)]
    assert (row.power_lag_1h, row.power_lag_24h) == (280.0, 257.0)
    # Each outlier on the way moves a lag back by one more hour.
    assert (row.power_lag_144h, row.power_lag_168h) == (135.0, 111.0)
    assert (late.power_lag_144h, late.power_lag_168h) == (154.0, 129.0)
    assert row.power_roll_mean_3h == pytest.approx(279.0) and row.temp_roll_mean_3h == 20.0
    assert row.hour == 13 and row.season == 3 and row.hour_sin == pytest.approx(math.sin(2 * math.pi * 13 / 24))
    assert all(row[name] is not None for name in feat.FEATURES) and len(feat.FEATURES) == 34


def test_an_outage_bridges_nights_nulls_and_missing_hours(spark):
    bright, dark = 1.0, 0.0
    series = {9: (5.0, bright), 10: (0.0, bright), 11: (None, bright), 13: (0.0, bright), 22: (0.0, dark), 34: (0.0, 0.73), 35: (0.0, 0.72), 36: (1.0, bright), 37: (0.0, bright), 38: (0.0, None)}
    rows = [("P", hour(k), power, light) for k, (power, light) in series.items()]
    profile = [("P", 3, h, float(h)) for h in range(24) if h != 13]
    got = plant_events.outages(spark.createDataFrame(rows, "plant string, ts timestamp_ntz, power_mwh double, irradiance_mj double"), spark.createDataFrame(profile, "plant string, season long, hour long, seasonal_hourly_median double"))
    # Hours 10, 13 and 34 (10:00 the next day) are one outage; 13:00 has no usual output.
    assert sorted(map(tuple, got.collect())) == [("P", hour(10), hour(34), 3, 20.0), ("P", hour(37), hour(37), 1, None)]


def test_gaps_change_where_either_flag_changes(spark, sites):
    generation = spark.createDataFrame([("P", hour(k), v) for k, v in [(1, 1.0), (2, None), (5, 0.0), (6, 1.0)]], "plant string, ts timestamp_ntz, power_mwh double")
    weather = spark.createDataFrame([(1, hour(k), None) for k in (1, 2, 3, 5)] + [(2, hour(4), 1.0)], "station_id long, ts timestamp_ntz, temp_c double")
    got = sorted(map(tuple, plant_events.coverage_gaps(generation, weather, sites).collect()))
    assert got == [("P", hour(2), hour(3), 2, True, False), ("P", hour(4), hour(4), 1, True, True), ("P", hour(6), hour(6), 1, False, True)]


def test_monthly_energy_of_a_plant_and_of_all(spark, sites):
    first = dt.datetime(2024, 7, 1)
    rows = [("P", first, 1.0), ("P", first - dt.timedelta(hours=1), None), ("P", first - dt.timedelta(hours=2), 0.2), ("P", first + dt.timedelta(hours=1), None)]
    got = plant_events.monthly_energy(spark.createDataFrame(rows, "plant string, ts timestamp_ntz, power_mwh double"), sites).collect()
    by_key = {(r.plant, r.month): (r.energy_mwh, r.measured_hours, r.capacity_factor) for r in got}
    assert by_key == {(plant, month): values for plant in ("P", None) for month, values in {"2024-06": (1.2, 2, 0.3), "2024-07": (None, 0, None)}.items()}


def test_training_matrix_has_the_features_as_built(spark, sf_small):
    features = {(r.plant, r.ts): r for r in solar.build_features(spark, sf_small).collect()}
    matrix = solar.model_training_matrix(spark, sf_small).collect()
    assert len(matrix) == len(features) > 0
    for plant in {r.plant for r in matrix}:
        own = sorted((r for r in matrix if r.plant == plant), key=lambda r: r.ts)
        assert [r.split for r in own] == ["train"] * int(len(own) * 0.8) + ["test"] * (len(own) - int(len(own) * 0.8))
        for r in own[::97]:
            built = features[plant, r.ts]
            assert all(r[name] == built[name] for name in ["power_mwh", *feat.FEATURES]) and r.label == pytest.approx(math.log1p(r.power_mwh))


def test_quality_counts_add_up_the_flags(spark, sf_small):
    flags = solar.flag_outliers(spark, sf_small).toPandas().groupby("plant")[["outage", "low_clearness", "outlier"]].agg(["sum", "size"])
    got = solar.quality_counts(spark, sf_small).toPandas().set_index("plant")
    assert (got["outage_rows"] == flags["outage", "sum"]).all() and (got["low_clearness_rows"] == flags["low_clearness", "sum"]).all()
    assert (got["surviving_rows"] == flags["outlier", "size"] - flags["outlier", "sum"]).all() and got["outlier_rows"].sum() > 0


def test_lags_by_time_stop_at_gaps(spark):
    rows = [("P", hour(k), float(k)) for k in (0, 1, 2, 4, 5, 26)]
    table = spark.createDataFrame(rows, "plant string, ts timestamp_ntz, power_mwh double")
    by_time = {r.ts: (r.power_lag_1h, r.power_lag_24h) for r in feat.add_lag_features(table, by="time").collect()}
    by_rows = {r.ts: r.power_lag_1h for r in feat.add_lag_features(table).collect()}
    assert by_time == {hour(0): (None, None), hour(1): (0.0, None), hour(2): (1.0, None), hour(4): (None, None), hour(5): (4.0, None), hour(26): (None, 2.0)}
    assert by_rows[hour(4)] == 2.0 and by_rows[hour(26)] == 5.0


def test_profile_grows_by_a_month_without_the_old_rows(spark, sf_small):
    rows = feat.add_calendar(solar.forward_fill(spark, sf_small))
    later = F.col("ts") >= F.lit("2025-03-01").cast("timestamp_ntz")
    stored = feat.profile_sketches(rows.where(~later))
    grown = feat.profile_from_sketches(stored.unionByName(feat.profile_sketches(rows.where(later)))).toPandas()
    power = rows.toPandas().groupby(["plant", "season", "hour"])["power_mwh"].apply(lambda x: x.to_numpy())
    assert len(grown) == len(power)
    for r in grown.itertuples():
        own = power[r.plant, r.season, r.hour]
        assert r.seasonal_hourly_mean == pytest.approx(own.mean())
        for value, rank in ((r.seasonal_hourly_q25, 0.25), (r.seasonal_hourly_median, 0.5), (r.seasonal_hourly_q75, 0.75)):
            assert (own < value).mean() - 0.02 <= rank <= (own <= value).mean() + 0.02


def test_performance_against_the_sunlight_and_the_other_plants(spark):
    last, first = dt.datetime(2024, 7, 1), dt.datetime(2024, 6, 30, 10)
    rows = [("P", first, 1.0, 3.6), ("P", hour(0), None, 1.8), ("P", last, 0.2, 1.8), ("P", hour(1), 9.0, 0.0), ("P", hour(2), 9.0, None)]
    rows = [*rows, *[(plant, first, energy, 3.6) for plant, energy in (("Q", 0.8), ("R", 0.0), ("Z", 1.0))]]
    table = spark.createDataFrame(rows, "plant string, ts timestamp_ntz, power_mwh double, irradiance_mj double")
    capacities = spark.createDataFrame([("P", 2.0), ("Q", 1.0), ("R", 1.0), ("Z", 0.0)], "plant string, capacity_mw double")
    got = {r.plant: tuple(r)[1:] for r in plant_events.performance_ratios(table, capacities).collect()}
    assert got["P"] == ("2024-06", pytest.approx(1.2), pytest.approx(3.0), pytest.approx(0.4), pytest.approx(1.0))
    assert got["Q"][3:] == (pytest.approx(0.8), pytest.approx(2.0)) and got["R"][3:] == (0.0, 0.0)
    assert got["Z"] == ("2024-06", 1.0, 0.0, None, None)


def test_profile_of_own_rows_needs_no_second_pass(spark, hourly, sites):
    """Each row gets what a join with the profile would give, while its series is read once."""
    hours = spark.range(400).selectExpr("concat('p', id % 2) AS plant", "id % 4 AS season", "id div 4 % 3 AS hour", "IF(id % 7 = 0, NULL, sqrt(id)) AS power_mwh")
    rows = feat.add_profile(hours)
    joined = feat.join_profile(hours, feat.seasonal_profile(hours)).select(*rows.columns)
    rounded = [F.round(c, 9).alias(c) if c in feat.PROFILE_COLUMNS else F.col(c) for c in rows.columns]
    assert rows.select(*rounded).exceptAll(joined.select(*rounded)).isEmpty() and rows.count() == 400

    table = feat.feature_table(hourly.alias("series_read"), sites, spark.createDataFrame([], "ts timestamp_ntz"))
    assert table._jdf.queryExecution().analyzed().toString().count("SubqueryAlias series_read") == 1
