"""Intermediate tables in the cluster's shared folder, and a stable sample of rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.session import new_work_dir, remove_work_dir

#: Folders written inside the innermost :func:`intermediate_tables`.
_made: list[list[str]] = []


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside this block when it ends well."""
    _made.append([])
    try:
        yield
        for path in _made[-1]:
            remove_work_dir(spark, path)
    finally:
        _made.pop()


def stored(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs a re-read, and a table that
    several later steps use is computed once. A ``lasting`` table outlives
    :func:`intermediate_tables`.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    if _made and not lasting:
        _made[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones for the same keys wherever the rows lie.

    The cut is found on hashes alone, so that no task sends other rows' texts.
    """
    hashed = df.select(F.xxhash64(F.col(key)).alias("hash"))
    cut = hashed.orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    return df.where(F.xxhash64(F.col(key)) <= F.lit(cut)).limit(rows)
