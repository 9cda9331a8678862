"""Charging jobs against their SQL statements and sessions worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from solvolt.operators import telemetry as tel
from solvolt.operators.charge_scan import previous_times
from solvolt.operators.clamped import clamped_path
from solvolt.plans import charging
from solvolt.plans import charging_sql as sql
from tests import charge_samples as made
from tests.oracle import assert_same, duck


def loop_clamp(start, deltas):
    x, out = start, []
    for d in deltas:
        x = min(1.0, max(0.0, x + d))
        out.append(x)
    return out


@settings(max_examples=300, deadline=None)
@given(
    st.floats(0.0, 1.0),
    st.lists(st.floats(-0.6, 0.6, allow_nan=False), min_size=0, max_size=60),
)
def test_clamped_path_matches_loop(start, deltas):
    got = clamped_path(start, np.array(deltas, dtype=float))
    want = loop_clamp(start, deltas)
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_clamped_path_examples():
    # From 0.75, steps +0.25, +0.25, -0.25 give 1, 1, 0.75: clamping only the total would end at 1.
    assert np.allclose(clamped_path(0.75, np.array([0.25, 0.25, -0.25])), [1.0, 1.0, 0.75])
    # 1.1 A for 360 s at 2.2 Ah adds 0.05.
    assert np.allclose(clamped_path(0.5, np.array([1.1 * 360 / 3600 / 2.2])), [0.55])


SQL_CASES = [
    ("ingest_charge_log", charging.ingest_charge_log, sql.INGEST_CHARGE_LOG, ["session_id", "seq"]),
    ("attach_profile", charging.attach_profile, sql.ATTACH_PROFILE, ["session_id"]),
    ("soc_from_ocv", charging.soc_from_ocv, sql.SOC_FROM_OCV, ["session_id", "seq"]),
    ("sample_interval", charging.sample_interval, sql.SAMPLE_INTERVAL, ["session_id", "seq"]),
]


@pytest.mark.parametrize("name,job,query,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_statement(spark, sf_medium, name, job, query, keys):
    assert_same(job(spark, sf_medium), duck(query, sf_medium), keys)


def test_snapshot_takes_lowest_seq_per_minute(spark, sf_medium):
    got = charging.periodic_snapshot(spark, sf_medium).select("session_id", "minute", "seq")
    assert_same(got, duck(sql.PERIODIC_SNAPSHOT_KEYS, sf_medium), ["session_id", "minute"])


@pytest.fixture(scope="module")
def analysed(spark):
    samples = tel.dedupe_samples(made.log_frame(spark, made.made_up_samples()))
    rows = tel.analyse(samples, made.session_frame(spark)).collect()
    return {(r["session_id"], r["seq"]): r for r in rows}


def test_states_and_charge_of_sessions_worked_out_by_hand(analysed):
    assert analysed.keys() == made.EXPECTED.keys()
    for key, (state, charge) in made.EXPECTED.items():
        assert analysed[key]["state"] == state, key
        if charge is not None:
            assert analysed[key]["estimated_soc"] == pytest.approx(charge, abs=1e-12), key


def test_limit_audits_worked_out_by_hand(analysed):
    # 42 degrees: 1.1 - 2 * 0.6 / 5 = 0.86 A; below 5 degrees: 0.5 A.
    hot, cold = analysed[2, 2], analysed[2, 3]
    assert hot["thermal_limit_a"] == pytest.approx(0.86) and hot["thermal_over"]
    assert cold["thermal_limit_a"] == 0.5 and not cold["thermal_over"]
    # Before the session charges there is no thermal limit.
    assert analysed[2, 0]["thermal_limit_a"] is None and not analysed[2, 0]["thermal_over"]
    # 0.98 of 1.0 charged: about 0.02 / 0.2 * 0.22 = 0.022 A are allowed.
    tapered = analysed[1, 5]
    assert tapered["taper_limit_a"] == pytest.approx(0.022, abs=1e-3) and tapered["taper_over"]
    assert tapered["cv_error_v"] == pytest.approx(0.01) and tapered["in_band"]
    # From 10 to 12 in half a second; 10.75 was allowed. Back to 10; 11.7 was allowed.
    rise, fall = analysed[1, 3], analysed[1, 4]
    assert (rise["slew_lower"], rise["slew_upper"]) == (9.7, 10.75) and rise["slew_violation"]
    assert fall["slew_lower"] == pytest.approx(11.7) and fall["slew_violation"]
    assert not analysed[1, 2]["slew_violation"] and analysed[1, 0]["slew_lower"] is None


def test_session_summary_worked_out_by_hand(spark):
    samples = tel.dedupe_samples(made.log_frame(spark, made.made_up_samples()))
    rows = {r["session_id"]: r for r in tel.session_summary(tel.analyse(samples, made.session_frame(spark))).collect()}
    assert (rows[1]["cv_at_s"], rows[1]["full_at_s"], rows[1]["duration_s"]) == (2.5, 3.0, 3.5)
    assert rows[3]["cv_at_s"] is None and rows[3]["full_at_s"] == 360.0 and rows[3]["final_estimated_soc"] == pytest.approx(0.5)
    assert rows[2]["samples"] == 4 and not rows[2]["reached_full"] and rows[2]["full_at_s"] is None


def test_estimate_accuracy_worked_out_by_hand(spark):
    rows = [(1, 0, 0.5, 0.5), (1, 1, 0.6, None), (1, 2, 0.7, 0.8), (2, 0, 0.4, None)]
    (got,) = tel.estimate_accuracy(spark.createDataFrame(rows, "session_id long, seq long, estimated_soc double, soc double")).collect()
    assert tuple(got) == pytest.approx((1, 2, -0.05, 0.05, 0.1, -0.1))


def test_phases_never_go_back(spark, sf_medium):
    order = {s: i for i, s in enumerate(["IDLE", "CHARGING_CC", "TRANSITION", "CHARGING_CV", "FULL"])}
    tr = charging.phase_transitions(spark, sf_medium).toPandas().sort_values(["session_id", "seq"])
    for _, g in tr.groupby("session_id"):
        ranks = [order[s] for s in g["to_state"]]
        assert ranks == sorted(ranks) and len(set(ranks)) == len(ranks)


def test_session_summary_agrees_with_chargers(spark, sf_medium):
    sessions = charging.charge_session_summary(spark, sf_medium).toPandas()
    chargers = charging.charger_violation_summary(spark, sf_medium).toPandas()
    assert sessions["samples"].sum() == chargers["samples"].sum()
    for c in ["thermal_violations", "taper_violations", "slew_violations"]:
        assert sessions[c].sum() == chargers[c].sum()
    assert len(sessions) == chargers["sessions"].sum()


def random_sessions(spark, lengths, seed):
    """Made-up sessions with pauses, missing values, discharge and slow transitions; some sample numbers are missing."""
    rng = np.random.default_rng(seed)
    rows = []
    for session, n in enumerate(lengths):
        seqs = np.flatnonzero(rng.random(n) > 0.05)
        times = np.cumsum(rng.choice([0.0, 0.25, 0.5, 90.0], len(seqs), p=[0.05, 0.5, 0.35, 0.1]))
        for seq, time_s in zip(seqs, times):
            voltage = None if rng.random() < 0.3 else float(rng.choice([3.8, 4.1, 4.19]))
            current = float(rng.choice([-1.0, 0.05, 1.0, 1.1], p=[0.1, 0.1, 0.4, 0.4]))
            rows.append(made.sample(session, int(seq), time_s, voltage=voltage, current=current, pwm=float(seq % 7), soc=None))
    return tel.dedupe_samples(made.log_frame(spark, rows))


@pytest.mark.parametrize("span", [1, 3, 50])
def test_chunks_of_a_session_give_what_one_pass_gives(spark, span):
    samples = random_sessions(spark, [400, 17, 1, 90, 90, 90], span)
    sessions = made.session_frame(spark)
    whole = tel.analyse(samples, sessions).toPandas().sort_values(["session_id", "seq"])
    parts = tel.analyse(samples, sessions, span).toPandas().sort_values(["session_id", "seq"])
    for column in ["state", "from_state", "slew_violation", "taper_over"]:
        assert parts[column].tolist() == whole[column].tolist(), column
    assert {"CHARGING_CC", "TRANSITION", "CHARGING_CV", "FULL"} <= set(whole["state"])
    for column in ["dt", "estimated_soc", "prev_pwm"]:
        assert np.allclose(parts[column], whole[column], rtol=0, atol=1e-9, equal_nan=True), column
    for _, own in whole.groupby("session_id"):
        steps = np.nan_to_num(own["current_a"] * own["dt"] / 3600 / own["capacity_ah"])
        known = own["ocv_soc"].dropna()
        assert np.allclose(own["estimated_soc"], loop_clamp(known.iloc[0] if len(known) else 0.0, steps), rtol=0, atol=1e-9)


def test_samples_move_once_for_the_whole_analysis(spark):
    samples = tel.dedupe_samples(made.log_frame(spark, made.made_up_samples()))
    analysed = tel.analyse(samples, made.session_frame(spark).hint("broadcast"))
    plan = analysed._jdf.queryExecution().executedPlan().toString()
    assert "charge-samples" not in plan
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "chunk" in line]) == 1


def test_intervals_reach_over_chunks(spark):
    samples = random_sessions(spark, [60, 5], 4).select("session_id", "seq", "time_s")
    got = previous_times(samples, 4).toPandas().sort_values(["session_id", "seq"])
    assert got["prev_time"].fillna(-1).tolist() == got.groupby("session_id")["time_s"].shift().fillna(-1).tolist()


def test_capacity_from_moved_charge(spark):
    rows = [(1, 0, 0.0, 9.0, None), (1, 1, 0.0, 9.0, 0.4), (1, 2, 720.0, 1.1, None), (1, 3, 0.01, None, None), (1, 4, 720.0, 1.1, 0.6), (1, 5, 720.0, 1.1, None)]
    rows += [(2, 0, None, 1.0, 0.5), (2, 1, 3600.0, -1.0, 0.5), (3, 0, None, 1.0, 0.5), (4, 0, None, 1.0, 0.2), (4, 1, 10.0, None, 0.3)]
    stepped = spark.createDataFrame(rows, "session_id long, seq long, dt double, current_a double, soc double")
    got = {r.session_id: tuple(r)[1:] for r in tel.capacity_estimates(stepped, made.session_frame(spark)).collect()}
    assert got.keys() == {1, 2, 4}
    assert got[1] == pytest.approx((0.2, 0.44, 2.2, 1.0))
    assert got[2] == (0.0, -1.0, None, None) and got[4][1:] == (0.0, 0.0, 0.0)


def test_capacity_estimates_of_all_sessions(spark, sf_medium):
    samples = charging.ingest_charge_log(spark, sf_medium).toPandas().sort_values(["session_id", "seq"])
    step = samples.groupby("session_id")["time_s"].diff()
    samples["ah"] = (samples["current_a"] * step.where(~(step <= 0), 0.01) / 3600).fillna(0.0)
    want = {}
    for session, own in samples.groupby("session_id"):
        measured = own.dropna(subset=["soc"])
        if len(measured) > 1:
            low, high = measured["seq"].iloc[[0, -1]]
            want[session] = (measured["soc"].iloc[-1] - measured["soc"].iloc[0], own["ah"][(own["seq"] > low) & (own["seq"] <= high)].sum())
    got = {r.session_id: (r.soc_change, r.charge_ah) for r in charging.cell_capacity_estimate(spark, sf_medium).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
