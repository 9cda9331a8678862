"""Jobs that write their result as a table and return it as stored.

Each takes ``(spark, data_dir, out_dir)`` and writes one folder per table below
``out_dir``, a new folder in the shared one by default. What the result leaves
out (rejected rows, re-sent samples, blocked hours) is written beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvolt.plans import charging, reports, solar
from solvolt.session import new_work_dir


def _written(spark: SparkSession, out_dir: str | None, result: str, **tables: DataFrame) -> DataFrame:
    """Write all ``tables``, each under its name, and read back the one named ``result``."""
    base = out_dir or new_work_dir(spark, result.replace("_", "-"))
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}")
    return spark.read.schema(tables[result].schema).parquet(f"{base}/{result}")


def hourly_generation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean hourly generation; ``quarantine`` holds the delivered rows that cannot be loaded, with the reason."""
    rows, rejected = solar.ingest_generation(spark, data_dir), solar.generation_quarantine(spark, data_dir)
    return _written(spark, out_dir, "hourly_generation", hourly_generation=rows, quarantine=rejected)


def generation_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value ever delivered for a plant-hour, to look up what was known after any delivery."""
    return _written(spark, out_dir, "generation_history", generation_history=solar.generation_versions(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One weather row per station and hour."""
    return _written(spark, out_dir, "hourly_weather", hourly_weather=solar.ingest_weather(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generation joined to its station's weather."""
    return _written(spark, out_dir, "hourly_series", hourly_series=solar.build_hourly_table(spark, data_dir))


def modelled_hours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The filled series without blocked hours; ``blocked_hour_matches`` counts what the list removed."""
    rows, matches = solar.exclude_blocked_hours(spark, data_dir), solar.blocked_hour_matches(spark, data_dir)
    return _written(spark, out_dir, "modelled_hours", modelled_hours=rows, blocked_hour_matches=matches)


def training_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typical output per plant, season and hour of the training rows."""
    return _written(spark, out_dir, "training_profile", training_profile=solar.training_seasonal_profile(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keys, target, split and the 34 features."""
    return _written(spark, out_dir, "training_matrix", training_matrix=solar.model_training_matrix(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy per plant with the acceptance gate."""
    return _written(spark, out_dir, "accuracy", accuracy=reports.accuracy_report(spark, data_dir))


def telemetry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per sample; ``resends`` counts the copies dropped."""
    rows, resends = charging.ingest_charge_log(spark, data_dir), charging.charge_log_resends(spark, data_dir)
    return _written(spark, out_dir, "telemetry", telemetry=rows, resends=resends)


def telemetry_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sample with its charge estimate, phase and audits."""
    return _written(spark, out_dir, "telemetry_analysis", telemetry_analysis=charging.charge_log_analysis(spark, data_dir))


def session_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per charging session."""
    return _written(spark, out_dir, "session_summaries", session_summaries=charging.charge_session_summary(spark, data_dir))
