"""Lines that many documents share, as compressed bitmaps per document, and texts without them.

A line is known by a 64-bit hash of its key: the line without white space at its
ends, A-Z as a-z. Hashed lines are dealt out by ranges of (hash, document) and
read in order of document and position, so that each document's first occurrence
comes first and a line that a third of all documents hold spreads over many
ranges. Texts take part only at the end, when the bitmaps are applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvolt.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_bitmaps(documents: DataFrame, least_documents: int = 10, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(doc_id, text_hash, dropped): for each document with lines to drop, a compressed bitmap of them.

    A line is dropped if its key has at least ``least_chars`` characters and
    stands in at least ``least_documents`` rows. With ``keep_first``, its first
    occurrence by doc_id and position stays. Bit i % 64 of the long that
    ``dropped`` maps i / 64 to stands for line i; longs without a bit are left out.
    """
    key = F.translate(F.btrim(F.col("line"), F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.length("key") >= least_chars)
        .select(F.xxhash64("key").alias("hash"), "doc_id", "text_hash", "position")
    )
    # Dealing rows out by range reads them twice, so texts are split and hashed before.
    ordered = stored(lines, "line-hashes").repartitionByRange("hash", "doc_id")
    document = Window.partitionBy("hash", "doc_id", "text_hash").orderBy("position")
    marked = ordered.withColumn("first", F.when(F.row_number().over(document) == 1, F.col("position")))
    runs = marked.groupBy("hash", "doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"), F.min("first").alias("first"))
    runs = stored(runs.withColumn("range", F.spark_partition_id()), "line-runs")
    # A line held by very many documents has a row per range here, and stays divided among them in the join.
    held = runs.where("first IS NOT NULL").groupBy("hash", "range").agg(F.count("*").alias("rows"), F.min(F.struct("doc_id", "first", "text_hash")).alias("kept"))
    everywhere = Window.partitionBy("hash")
    totals = runs.select("hash", "range").distinct().join(held, ["hash", "range"], "left").withColumns({"rows": F.sum("rows").over(everywhere), "kept": F.min("kept").over(everywhere)})
    found = runs.drop("first").join(totals.where(F.col("rows") >= least_documents), ["hash", "range"])
    if keep_first:
        is_first = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash")) & (F.expr("kept.first div 64") == F.col("word"))
        found = found.withColumn("bits", F.when(is_first, F.expr("bits & ~shiftleft(1L, kept.first % 64)")).otherwise(F.col("bits")))
    words = found.groupBy("doc_id", "text_hash", "word").agg(F.bit_or("bits").alias("bits")).where("bits != 0")
    return words.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with the marked lines cut from ``text``, plus n_lines and n_dropped.

    NULL and empty texts are one empty line, and come out as empty texts. A
    document may lose all its lines; its row stays.
    """
    words = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("dropped"))), lambda w: F.coalesce(F.try_element_at("dropped", w), F.lit(0).cast("long")))
    whole = bitmaps.select("doc_id", "text_hash", words.alias("dropped"))
    marked = documents.withColumn("text_hash", F.xxhash64("text")).join(whole, ["doc_id", "text_hash"], "left")
    lines = _lines(F.col("text"))

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, (i % 64).cast("int")) == 0

    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays))
    counts = marked.withColumn("kept", kept).withColumn("n_lines", F.size(lines).cast("long")).withColumn("n_dropped", F.col("n_lines") - F.size("kept"))
    return counts.withColumn("text", F.array_join("kept", "\n")).drop("kept", "dropped", "text_hash")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents hold, as counts and a digest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    clean = drop_lines(documents, line_bitmaps(documents))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
