"""Recorded charging telemetry: dedup, profiles, state of charge, phases and audits.

The controller's rules are applied to recorded samples of many sessions to
estimate, label and audit them; nothing here steers a charger. What a sample
owes to earlier ones comes from a scan over bounded chunks of its session, so no
task holds a whole session, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvolt.functions import battery as bat
from solvolt.operators.charge_scan import CHUNK, SPAN, chunk_of, scan_sessions

KEYS = ["session_id"]
SAMPLE_VALUES = ["charger_id", "ts", "time_s", "voltage_v", "current_a", "temp_c", "pwm", "soc", "received_at"]
SETTINGS = ["target_soc", "max_current_a", "capacity_ah", "start_seq"]


def dedupe_samples(log: DataFrame) -> DataFrame:
    """One row per (session_id, seq): the copy received first, with the ``chunk`` of its session that it lies in.

    Copies sharing ``received_at`` are identical, so the choice does not depend
    on storage order. Rows are spread by chunk, as the scan along sessions needs
    them, so that it does not move them again.
    """
    values = [c for c in SAMPLE_VALUES if c in log.columns]
    spread = log.withColumn("chunk", chunk_of(F.col("seq"))).repartition(*CHUNK)
    first = F.min(F.struct("received_at", *[c for c in values if c != "received_at"])).alias("s")
    return spread.groupBy(*CHUNK, "seq").agg(first).select("session_id", "seq", *[F.col(f"s.{c}").alias(c) for c in values], "chunk")


def resend_report(log: DataFrame) -> DataFrame:
    """One row: delivered samples, distinct samples and re-sent copies dropped."""
    copies = log.groupBy("session_id", "seq").agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.sum("copies").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_samples"),
        F.sum(F.col("copies") - 1).alias("resent_dropped"),
    )


def session_settings(sessions: DataFrame) -> DataFrame:
    return sessions.dropDuplicates(KEYS).select(*KEYS, *SETTINGS, F.lit(True).alias("has_profile"))


def with_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "target_soc": F.coalesce(F.col("target_soc"), F.lit(bat.DEFAULT_TARGET_SOC)),
            "max_current_a": F.coalesce(F.col("max_current_a"), F.lit(bat.DEFAULT_MAX_CURRENT_A)),
            "capacity_ah": F.coalesce(F.col("capacity_ah"), F.lit(bat.DEFAULT_CAPACITY_AH)),
            "start_seq": F.coalesce(F.col("start_seq"), F.lit(bat.DEFAULT_START_SEQ).cast("long")),
            "has_profile": F.coalesce(F.col("has_profile"), F.lit(False)),
        }
    )


def session_profiles(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per logged session with its settings, defaults filled in."""
    ids = samples.select(*KEYS).distinct()
    return with_defaults(ids.join(session_settings(sessions), KEYS, "left"))


def attach_settings(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every sample with its session's settings.

    The sessions table is a dimension keyed by session; adaptive execution
    broadcasts it when measured small and otherwise shuffles both sides on
    ``session_id``, splitting a session that holds many of the samples.
    """
    return with_defaults(samples.join(session_settings(sessions), KEYS, "left"))


def audit_samples(df: DataFrame) -> DataFrame:
    """Thermal (CC), taper and deadband (CV) and slew (all active) audit columns, each row on its own."""
    in_cc = F.col("state") == bat.CC
    in_cv = F.col("state") == bat.CV
    nominal = F.col("max_current_a")
    remaining = bat.taper_remaining(F.col("target_soc"), F.col("estimated_soc"))
    staged = df.withColumns(
        {
            "thermal_limit_a": F.when(in_cc, bat.thermal_limit(F.col("temp_c"), nominal)),
            "taper_remaining": F.when(in_cv, remaining),
            "cv_error_v": F.when(in_cv, bat.CV_SETPOINT_V - F.col("voltage_v")),
        }
    )
    staged = staged.withColumns(
        {
            "taper_limit_a": F.when(in_cv, bat.taper_limit(F.col("taper_remaining"), nominal)),
            "slew_lower": F.col("prev_pwm") - bat.SLEW_DOWN_PER_S * F.col("dt"),
            "slew_upper": F.col("prev_pwm") + bat.SLEW_UP_PER_S * F.col("dt"),
            "in_band": F.when(in_cv, F.abs(F.col("cv_error_v")) <= bat.CV_DEADBAND_V),
        }
    )
    exempt = F.col("state").isin(bat.IDLE, bat.FULL)
    outside = (F.col("pwm") < F.col("slew_lower") - bat.SLEW_TOLERANCE) | (
        F.col("pwm") > F.col("slew_upper") + bat.SLEW_TOLERANCE
    )
    return staged.withColumns(
        {
            "thermal_over": in_cc & bat.over(F.col("current_a"), F.col("thermal_limit_a")),
            "taper_over": in_cv & bat.over(F.col("current_a"), F.col("taper_limit_a")),
            "slew_violation": ~exempt & F.coalesce(outside, F.lit(False)),
        }
    )


def analyse(samples: DataFrame, sessions: DataFrame, span: int = SPAN) -> DataFrame:
    """Deduplicated samples enriched with settings, dt, SoC estimates, phase and audits.

    Phases only move forward: IDLE, CHARGING_CC, TRANSITION, CHARGING_CV, FULL.
    """
    rows = attach_settings(samples, sessions).withColumn("ocv_soc", bat.ocv_soc(F.col("voltage_v")))
    return audit_samples(scan_sessions(rows, span))


def phase_changes(analysed: DataFrame) -> DataFrame:
    """Rows where the phase differs from the previous sample's, plus each session's first sample."""
    changed = analysed.where(F.col("from_state").isNull() | (F.col("from_state") != F.col("state")))
    return changed.select(
        "session_id", "seq", "ts", "time_s", "from_state", F.col("state").alias("to_state"), "estimated_soc", "voltage_v"
    )


def periodic_snapshot(analysed: DataFrame, every_s: float = 60.0) -> DataFrame:
    """One sample per session and ``every_s`` seconds of session time: the lowest seq in it."""
    fields = ["time_s", "voltage_v", "current_a", "temp_c", "pwm", "estimated_soc", "state"]
    first = F.min(F.struct(F.col("seq"), *[F.col(c) for c in fields])).alias("s")
    bucket = F.floor(F.col("time_s") / every_s).cast("long").alias("minute")
    return analysed.groupBy("session_id", bucket).agg(first).select(
        "session_id", "minute", F.col("s.seq").alias("seq"), *[F.col(f"s.{c}").alias(c) for c in fields]
    )


def session_summary(analysed: DataFrame) -> DataFrame:
    """One row per session: span, final state, CV and FULL times, final SoC and violations."""
    seq = F.col("seq")
    cv_seq = F.when(F.col("state") == bat.CV, seq)
    full_seq = F.when(F.col("state") == bat.FULL, seq)
    summary = analysed.groupBy("session_id").agg(
        F.min_by("charger_id", seq).alias("charger_id"),
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.max("time_s") - F.min("time_s")).alias("duration_s"),
        F.max_by("state", seq).alias("final_state"),
        F.max(F.col("state") == bat.FULL).alias("reached_full"),
        F.min_by(F.when(cv_seq.isNotNull(), F.col("time_s")), cv_seq).alias("cv_at_s"),
        F.min_by(F.when(full_seq.isNotNull(), F.col("time_s")), full_seq).alias("full_at_s"),
        F.max_by("estimated_soc", seq).alias("final_estimated_soc"),
        F.count_if(F.col("thermal_over")).alias("thermal_violations"),
        F.count_if(F.col("taper_over")).alias("taper_violations"),
        F.count_if(F.col("slew_violation")).alias("slew_violations"),
    )
    return summary


def estimate_accuracy(analysed: DataFrame) -> DataFrame:
    """How far the estimated charge is from the measured one, per session with a measurement; positive means too high."""
    error = F.col("estimated_soc") - F.col("soc")
    return analysed.where(F.col("soc").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("compared_samples"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.max(F.abs(error)).alias("max_abs_error"),
        F.max_by(error, "seq").alias("final_error"),
    )


def capacity_estimates(stepped: DataFrame, sessions: DataFrame) -> DataFrame:
    """The cell's real capacity per session: the charge moved between its first and last measured charge state.

    ``stepped`` are distinct samples with their interval ``dt``. A missing current
    moves nothing. Sessions with fewer than two measurements have no row.
    """
    reading = F.struct("seq", "soc")
    measured = stepped.where(F.col("soc").isNotNull()).groupBy(*KEYS).agg(F.min(reading).alias("first"), F.max(reading).alias("last")).where("first.seq < last.seq")
    between = stepped.join(measured, KEYS).where("seq > first.seq AND seq <= last.seq")
    moved = between.groupBy(*KEYS).agg(
        F.any_value(F.col("last.soc") - F.col("first.soc")).alias("soc_change"),
        F.coalesce(F.sum(F.col("current_a") * F.col("dt") / 3600), F.lit(0.0)).alias("charge_ah"),
    )
    sized = attach_settings(moved, sessions).withColumn("measured_capacity_ah", F.try_divide("charge_ah", "soc_change"))
    return sized.select(*KEYS, "soc_change", "charge_ah", "measured_capacity_ah", F.try_divide("measured_capacity_ah", "capacity_ah").alias("capacity_ratio"))


def charger_summary(sessions_summary: DataFrame) -> DataFrame:
    """Per charger: sessions, samples, full sessions and violations, with a violation rate."""
    agg = sessions_summary.groupBy("charger_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("samples").alias("samples"),
        F.count_if(F.col("reached_full")).alias("full_sessions"),
        F.sum("thermal_violations").alias("thermal_violations"),
        F.sum("taper_violations").alias("taper_violations"),
        F.sum("slew_violations").alias("slew_violations"),
    )
    total = F.col("thermal_violations") + F.col("taper_violations") + F.col("slew_violations")
    return agg.withColumn("violation_rate", F.try_divide(total.cast("double"), F.col("samples")))
