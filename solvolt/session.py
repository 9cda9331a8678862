"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume.

    * Session time zone UTC: telemetry instants are UTC, and the solar jobs keep
      local wall-clock times as ``timestamp_ntz`` so no conversion is implied.
    * Legacy Java charsets: delivered CSV files are CP949 (read as ``MS949``).
    * Adaptive execution: lets Spark pick broadcast joins from measured sizes,
      coalesce small shuffle partitions and split skewed join partitions.
    * Shuffle partitions of 8 MB: hours and flags compress so well that a
      partition takes some forty times its size in memory to sort and join.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read and write it, so jobs keep lineage cuts, streaming
    checkpoints and stored tables below it. Raises when the setting is missing,
    because a machine-local folder would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/solvolt-{label}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` named earlier in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Jobs that reuse one table many times (model fits, cross-validation folds)
    read it back from reliable storage instead of recomputing a long plan, and
    a lost executor costs a re-read rather than a rebuild.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/lineage")
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, however many steps read which columns."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
