"""Forecasts from weighted terms: the coming day's output, and the time until a charge is full.

The weights come from one pass over the training rows (least squares on summed
products), so they do not depend on how the rows are spread. Both jobs save
their model and take the path of a saved one, to forecast without fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.operators import charge_time, day_ahead
from solvolt.plans import charging, solar
from solvolt.session import new_work_dir, written
from solvolt.sources.tables import read_table


def fit_weights(rows: DataFrame, terms: list[str], model_path: str) -> str | None:
    """Save the weights of ``terms`` that come closest to ``target``; None if there is no row to learn from."""
    if rows.isEmpty():
        return None
    line = LinearRegression(featuresCol="terms", labelCol="target", predictionCol="expected", fitIntercept=False, solver="normal")
    Pipeline(stages=[VectorAssembler(inputCols=terms, outputCol="terms"), line]).fit(rows).write().save(model_path)
    return model_path


def expected(rows: DataFrame, model_path: str | None) -> DataFrame:
    """``rows`` with the model's ``expected`` value, at least 0; NULL without a model."""
    if model_path is None:
        return rows.withColumn("expected", F.lit(None).cast("double"))
    return PipelineModel.load(model_path).transform(rows).withColumn("expected", F.greatest("expected", F.lit(0.0)))


def day_ahead_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each plant's expected output per hour of the last fifth of all days and of the day after them.

    Every day is forecast from what was known when it began. Without
    ``model_path``, a model is fitted on the days before and saved first.
    """
    generation, sites = solar.ingest_generation(spark, data_dir), read_table(spark, data_dir, "plant_sites")
    first, later = day_ahead.split_days(day_ahead.delivered_days(generation))
    rows = written(day_ahead.day_terms(generation, solar.ingest_weather(spark, data_dir), sites, first + later), "forecast-hours")
    begin = F.lit(later[0] if later else None).cast("date")
    if model_path is None:
        blocked = read_table(spark, data_dir, "blocked_hours").select("ts")
        train = rows.where((F.col("day") < begin) & F.col("actual").isNotNull()).join(blocked, "ts", "left_anti")
        train = train.withColumn("target", F.col("actual") / F.col("scale"))
        model_path = fit_weights(train, day_ahead.TERMS, f"{new_work_dir(spark, 'day-ahead-model')}/model")
    forecast = expected(rows.where(F.col("day") >= begin), model_path)
    return forecast.select("plant", "ts", "actual", (F.col("expected") * F.col("scale")).alias("predicted"))


def charging_time_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Seconds until full, expected and actual, at every charging sample of the latest fifth of all sessions.

    Without ``model_path``, a model is fitted on the sessions before and saved first.
    """
    columns = ["session_id", "seq", "ts", "time_s", "current_a", "max_current_a", "capacity_ah", "estimated_soc", "state"]
    samples = written(charging.charge_log_analysis(spark, data_dir).select(*columns), "forecast-samples")
    rows = charge_time.time_terms(samples).join(charge_time.early_sessions(samples), "session_id")
    if model_path is None:
        train = rows.where("early AND actual_s IS NOT NULL").withColumn("target", F.col("actual_s"))
        model_path = fit_weights(train, charge_time.TERMS, f"{new_work_dir(spark, 'charging-time-model')}/model")
    return expected(rows.where("NOT early"), model_path).select("session_id", "seq", "actual_s", F.col("expected").alias("predicted_s"))
