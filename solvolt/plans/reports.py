"""Accuracy reports over test-hour predictions.

The reports run on a deterministic stand-in forecast, persistence (the power 24
rows earlier), so they can be checked without a trained model; the same
functions take a model's predictions with columns (plant, ts, actual,
predicted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvolt.operators import metrics
from solvolt.operators import splits
from solvolt.operators import timeseries as tsx
from solvolt.operators.features import KEYS, add_lag_features
from solvolt.operators.weather import WEATHER_VALUES
from solvolt.plans import solar


def persistence_from_filled(filled: DataFrame) -> DataFrame:
    """Test rows with the power 24 rows earlier as the prediction, weather kept."""
    split = splits.chronological_split(add_lag_features(filled), KEYS)
    test = split.where((F.col("split") == "test") & F.col("power_lag_24h").isNotNull())
    preds = test.select(
        "plant",
        "ts",
        F.col("power_mwh").alias("actual"),
        F.col("power_lag_24h").alias("predicted"),
        *WEATHER_VALUES,
    )
    return metrics.residual_columns(preds)


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence_from_filled(solar.forward_fill(spark, data_dir))


def persistence_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast for each plant's test hours, with errors."""
    return _preds(spark, data_dir).select("plant", "ts", "actual", "predicted", "error", "abs_error")


def masked_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime-only mean absolute percentage error per plant."""
    return metrics.masked_mape(_preds(spark, data_dir), solar.daytime_threshold(spark, data_dir), KEYS)


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination per plant."""
    return metrics.r2_score(_preds(spark, data_dir), KEYS)


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and unmasked MAPE per plant as metric-value rows."""
    return metrics.error_metrics(_preds(spark, data_dir), KEYS)


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline accuracy per plant and the 15% masked-MAPE gate."""
    return metrics.accuracy_report(_preds(spark, data_dir), solar.daytime_threshold(spark, data_dir), KEYS)


def hourly_profile_of(preds: DataFrame) -> DataFrame:
    return preds.groupBy("plant", F.hour("ts").cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted power per plant and hour of day."""
    return hourly_profile_of(_preds(spark, data_dir))


def hour_weekday_pivot_of(preds: DataFrame) -> DataFrame:
    """Mean actual with hours as rows and weekdays (Monday 0) as columns.

    The weekday values are listed, so the pivot needs no extra pass to find them.
    """
    pivot = (
        preds.withColumn("hour", F.hour("ts").cast("long"))
        .withColumn("_wd", F.weekday("ts"))
        .groupBy("plant", "hour")
        .pivot("_wd", list(range(7)))
        .agg(F.avg("actual"))
    )
    return pivot.select("plant", "hour", *[F.col(str(d)).alias(f"wd{d}") for d in range(7)])


def hour_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual power per plant, hour of day and weekday."""
    return hour_weekday_pivot_of(_preds(spark, data_dir))


def monthly_error_metrics_of(preds: DataFrame, min_rows: int = 10) -> DataFrame:
    monthly = preds.groupBy("plant", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), metrics.mae_agg().alias("mae"), metrics.rmse_agg().alias("rmse")
    )
    return monthly.where(F.col("rows") >= min_rows)


def monthly_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and calendar month with at least 10 rows: MAE and RMSE."""
    return monthly_error_metrics_of(_preds(spark, data_dir))


def chunk_error_metrics_of(preds: DataFrame, size: int = 1440, min_rows: int = 10) -> DataFrame:
    chunked = preds.withColumn("chunk", F.floor(tsx.row_index(KEYS) / size).cast("long"))
    agg = chunked.groupBy("plant", "chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        metrics.mae_agg().alias("mae"),
    )
    return agg.where(F.col("rows") >= min_rows)


def chunk_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, consecutive 1,440-row chunks of predictions with their span and MAE."""
    return chunk_error_metrics_of(_preds(spark, data_dir))


def trend_fit_of(preds: DataFrame) -> DataFrame:
    return preds.groupBy("plant").agg(
        F.regr_slope("predicted", "actual").alias("slope"),
        F.regr_intercept("predicted", "actual").alias("intercept"),
    )


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of predicted on actual per plant."""
    return trend_fit_of(_preds(spark, data_dir))


def trend_points_of(preds: DataFrame, n: int = 100) -> DataFrame:
    fit = preds.groupBy("plant").agg(
        F.regr_slope("predicted", "actual").alias("slope"),
        F.regr_intercept("predicted", "actual").alias("intercept"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("_top"),
    )
    points = fit.where(F.col("slope").isNotNull()).withColumn(
        "point", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    )
    x = F.col("point") * F.col("_top") / float(n - 1)
    return points.select("plant", "point", x.alias("x"), (F.col("slope") * x + F.col("intercept")).alias("y"))


def trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted trend line at 100 even points from 0 to the largest value."""
    return trend_points_of(_preds(spark, data_dir))


def worst_predictions_of(preds: DataFrame, k: int = 50) -> DataFrame:
    """Per plant, the ``k`` largest absolute errors, ties to the earlier hour.

    A ranked filter on ``row_number`` plans as a per-partition group limit, so
    each task keeps only its top ``k`` per plant before anything is shuffled.
    """
    w = Window.partitionBy("plant").orderBy(F.desc("abs_error"), F.asc("ts"))
    ranked = preds.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select(
        "plant", "rank", "ts", "actual", "predicted", "error", "abs_error", *WEATHER_VALUES
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's 50 hours with the largest absolute prediction error, with weather inputs."""
    return worst_predictions_of(_preds(spark, data_dir))
