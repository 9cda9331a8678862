"""Time-ordered train/test splits and expanding-window folds per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvolt.operators import timeseries as tsx


def chronological_split(df: DataFrame, keys: Sequence[str], frac: float = 0.8) -> DataFrame:
    """Per series of n rows, positions below floor(frac * n) train, the rest test."""
    n = F.count(F.lit(1)).over(tsx.whole(keys))
    return (
        df.withColumn("row_index", tsx.row_index(keys))
        .withColumn("_n", n)
        .withColumn(
            "split",
            F.when(F.col("row_index") < F.floor(F.col("_n") * frac), F.lit("train")).otherwise(F.lit("test")),
        )
        .drop("_n")
    )


def expanding_folds(train: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Assign train rows to ``k`` expanding-window folds.

    With m train rows and size = floor(m / (k + 1)), fold i validates on
    positions [m - (k - i) * size, m - (k - i - 1) * size) and trains on all
    earlier positions. Each row is emitted once per fold it belongs to.
    """
    folds = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long")))
    return with_role(fold_positions(train, keys, k).withColumn("fold", folds), k)


def fold_positions(train: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Train rows once each, with what tells their role in every fold; series too short for ``k`` folds drop out."""
    return (
        train.withColumn("_pos", tsx.row_index(keys))
        .withColumn("_m", F.count(F.lit(1)).over(tsx.whole(keys)))
        .withColumn("_size", F.floor(F.col("_m") / (k + 1)))
        .where(F.col("_size") > 0)
    )


def with_role(positions: DataFrame, k: int = 5) -> DataFrame:
    """The rows of :func:`fold_positions` that belong to their ``fold``, with their role in it."""
    start = F.col("_m") - (k - F.col("fold")) * F.col("_size")
    role = F.when(F.col("_pos") < start, F.lit("train")).when(
        F.col("_pos") < start + F.col("_size"), F.lit("validate")
    )
    return positions.withColumn("role", role).where(F.col("role").isNotNull()).drop("_pos", "_m", "_size")


def daytime_threshold(train: DataFrame, keys: Sequence[str], fraction: float = 0.05, target: str = "power_mwh") -> DataFrame:
    """Per series, ``fraction`` of the largest training target."""
    return train.groupBy(*keys).agg(F.max(target).alias("max_train_power")).withColumn(
        "threshold", F.col("max_train_power") * fraction
    )
