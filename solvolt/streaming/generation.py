"""Generation deliveries as a file stream merged into the stored hourly table.

New delivery files are read with the wide generation schema; each micro-batch
is cleaned, its rejected rows quarantined and its hours merged into the
month-partitioned stored table. A batch replayed after a restart changes neither,
and the stream resumes from the last committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvolt.sources import hourly_store as store
from solvolt.sources.tables import GEN_DAILY


def run_generation_ingest(
    spark: SparkSession,
    landing_dir: str,
    sites: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    files_per_trigger: int = 2,
) -> None:
    """Merge every file now in ``landing_dir`` into ``table_root`` and stop.

    Batch numbers start anew with each checkpoint, so the rejected rows are kept
    under the stream's own id, which Spark stores with the checkpoint.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.read.schema("id string").json(f"{checkpoint_dir}/metadata").first()["id"]
        store.merge_generation(batch.sparkSession, table_root, batch, sites, stream_id, batch_id)

    stream = spark.readStream.schema(GEN_DAILY).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
