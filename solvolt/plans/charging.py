"""Charging telemetry jobs over the stored charge log and session profiles.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.functions import battery as bat
from solvolt.operators import telemetry as tel
from solvolt.operators.charge_scan import previous_times
from solvolt.session import configure
from solvolt.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tel.dedupe_samples(read_table(spark, data_dir, "charge_log"))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_sessions")


def _analysed(spark: SparkSession, data_dir: str, *unused: str) -> DataFrame:
    """All samples analysed, without the ``unused`` measurements."""
    configure(spark)
    log = read_table(spark, data_dir, "charge_log")
    samples = tel.dedupe_samples(log.drop(*[c for c in unused if c != "received_at"])).drop(*unused)
    return tel.analyse(samples, _sessions(spark, data_dir))


def ingest_charge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One telemetry row per (session, sample number); the first-received copy is kept."""
    return _samples(spark, data_dir).select(
        "session_id", "seq", "charger_id", "ts", "time_s", "voltage_v", "current_a", "temp_c", "pwm", "soc", "received_at"
    )


def charge_log_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many re-sent telemetry copies the dedup drops."""
    configure(spark)
    return tel.resend_report(read_table(spark, data_dir, "charge_log"))


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged session's target, nominal current, capacity and start sample."""
    prof = tel.session_profiles(_samples(spark, data_dir), _sessions(spark, data_dir))
    return prof.select("session_id", "target_soc", "max_current_a", "capacity_ah", "start_seq", "has_profile")


def soc_from_ocv(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of charge read from each sample's voltage on the cell's OCV curve."""
    return _samples(spark, data_dir).select("session_id", "seq", "voltage_v", bat.ocv_soc(F.col("voltage_v")).alias("ocv_soc"))


def _stepped(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    samples = previous_times(_samples(spark, data_dir).select("session_id", "seq", "time_s", *columns))
    return samples.withColumn("dt", bat.guarded_step(F.col("time_s") - F.col("prev_time"))).drop("prev_time")


def sample_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since each session's previous sample; zero or backward steps become 0.01."""
    return _stepped(spark, data_dir)


def coulomb_soc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coulomb-counted state of charge per sample, clamped to [0, 1] at every step."""
    return _analysed(spark, data_dir).select("session_id", "seq", "dt", "estimated_soc")


def label_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging phase of every sample."""
    return _analysed(spark, data_dir).select("session_id", "seq", "state")


def phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phase change of every session, with time, SoC and voltage."""
    return tel.phase_changes(_analysed(spark, data_dir))


def periodic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status sample per session per minute of session time."""
    return tel.periodic_snapshot(_analysed(spark, data_dir, "charger_id", "ts", "received_at"))


def thermal_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-current samples against the temperature-derated current limit."""
    df = _analysed(spark, data_dir).where(F.col("state") == bat.CC)
    return df.select(
        "session_id", "seq", "temp_c", "current_a", F.col("thermal_limit_a").alias("limit_a"), F.col("thermal_over").alias("over_limit")
    )


def voltage_deadband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-voltage samples' distance from the 4.2 V setpoint and whether they are in band."""
    df = _analysed(spark, data_dir).where(F.col("state") == bat.CV)
    return df.select("session_id", "seq", "voltage_v", "cv_error_v", "in_band")


def taper_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-voltage samples against the tapering current limit near the target charge."""
    df = _analysed(spark, data_dir).where(F.col("state") == bat.CV)
    return df.select(
        "session_id",
        "seq",
        F.col("taper_remaining").alias("remaining"),
        "current_a",
        F.col("taper_limit_a").alias("limit_a"),
        F.col("taper_over").alias("over_limit"),
    )


def slew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duty-cycle steps against the allowed rise and fall rates."""
    return _analysed(spark, data_dir).select(
        "session_id",
        "seq",
        "pwm",
        "prev_pwm",
        F.col("slew_lower").alias("lower"),
        F.col("slew_upper").alias("upper"),
        F.col("slew_violation").alias("violation"),
    )


ANALYSIS_COLUMNS = [
    "session_id", "seq", "charger_id", "ts", "time_s", "voltage_v", "current_a", "temp_c", "pwm", "soc",
    "received_at", "target_soc", "max_current_a", "capacity_ah", "start_seq", "has_profile", "dt", "ocv_soc",
    "estimated_soc", "state", "thermal_limit_a", "thermal_over", "taper_remaining", "taper_limit_a",
    "taper_over", "cv_error_v", "in_band", "prev_pwm", "slew_lower", "slew_upper", "slew_violation",
]


def charge_log_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated sample with profile, interval, SoC estimates, phase and all audits."""
    return _analysed(spark, data_dir).select(*ANALYSIS_COLUMNS)


def charge_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: span, final state, CV and FULL times, final SoC and violation counts."""
    return tel.session_summary(_analysed(spark, data_dir, "received_at"))


def charger_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger: sessions, samples, full sessions, violations and violation rate."""
    return tel.charger_summary(charge_session_summary(spark, data_dir))


def soc_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session with measured charge: how far the estimate is off, on average, at most and at the end."""
    return tel.estimate_accuracy(_analysed(spark, data_dir))


def cell_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session with measured charge: the cell's real capacity, and its ratio to the setting."""
    return tel.capacity_estimates(_stepped(spark, data_dir, "current_a", "soc"), _sessions(spark, data_dir))
