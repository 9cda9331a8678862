"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to whole numbers. The index keeps, for a block of
rows, one bitmap per bit and component. A query adds up the bitmaps of all
components, shifted by the bits of its own, which gives the scores of the whole
block as bitmaps again. The best rows are picked from the most significant bit
downward; rows tied at the boundary are resolved by id.

Vectors with huge components don't fit the bitmaps. They are kept in blocks of
their own and compared one by one, in whole numbers of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvolt.llm.storage import stored

BLOCK_ROWS = 1 << 14
QUERY_ROWS = 256
SCALE = 256
#: Components of indexed vectors stay below this after scaling, so that scores fit 64 bits.
LARGEST = 1 << 24
LONG = 1 << 63

#: ``numbers`` are 32-bit whole numbers, or with ``huge``, whole numbers as doubles.
_BLOCK = "ids binary, numbers binary, width int, huge boolean"


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, huge) of rows without NULL or non-finite components."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * SCALE) < float("inf")))
    huge = F.exists(vector, lambda x: F.abs(x) >= LARGEST / SCALE)
    return vectors.where(vector.isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), huge.alias("huge"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of ``size`` at most: ids and quantised components as arrays of whole numbers."""

    def packed(ids: list[np.ndarray], numbers: list[np.ndarray], huge: bool) -> Iterator[pa.RecordBatch]:
        all_ids = np.concatenate(ids)
        width = max(n.shape[1] for n in numbers)
        table = np.concatenate([np.pad(n, ((0, 0), (0, width - n.shape[1]))) for n in numbers])
        for k in range(0, len(all_ids), size):
            part = [all_ids[k : k + size].tobytes(), table[k : k + size].astype(np.float64 if huge else np.int32).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([part[0]], pa.binary()), pa.array([part[1]], pa.binary()), pa.array([width], pa.int32()), pa.array([huge])], ["ids", "numbers", "width", "huge"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
        for whole_batch in batches:
            for huge, (ids, numbers) in held.items():
                batch = whole_batch.filter(pc.equal(whole_batch.column(2), huge))
                if not batch.num_rows:
                    continue
                lengths = np.diff(batch.column(1).offsets.to_numpy())
                table = np.zeros((batch.num_rows, max(int(lengths.max()), 1)))
                table[np.arange(table.shape[1]) < lengths[:, None]] = np.floor(SCALE * batch.column(1).flatten().to_numpy(zero_copy_only=False))
                ids.append(batch.column(0).to_numpy())
                numbers.append(table)
                if sum(map(len, ids)) >= size:
                    yield from packed(ids, numbers, huge)
                    held[huge] = ([], [])
        for huge, (ids, numbers) in held.items():
            if ids:
                yield from packed(ids, numbers, huge)

    return rows.mapInArrow(pack, _BLOCK)


def _numbers(raw: bytes, width: int, huge: bool) -> np.ndarray:
    """A block's components: 64-bit whole numbers, or with ``huge``, Python's."""
    if huge:
        return np.array([int(x) for x in np.frombuffer(raw, np.float64)], object).reshape(-1, width)
    return np.frombuffer(raw, np.int32).reshape(-1, width).astype(np.int64)


def _sortable(score: int) -> bytes:
    """Bytes in the order of the whole numbers, whatever their size."""
    size = score.bit_length() // 8 + 1
    head = (LONG + size if score >= 0 else LONG - size).to_bytes(8)
    return head + (score if score >= 0 else score + (1 << 8 * size)).to_bytes(size)


class BitSlices:
    """The bitmaps of a block of rows, least significant bit first, and their complements for negative factors."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.rows, self.width = numbers.shape
        low, high = int(numbers.min(initial=0)), int(numbers.max(initial=0))
        self.bits = max((high - low).bit_length(), 1)
        self.words = -(-self.rows // 64)
        shifted = (numbers - low).T
        self.slices = np.stack([self._bitmaps((shifted >> b) & 1) for b in range(self.bits)], 1)
        self.complements = np.stack([self._bitmaps(1 - ((shifted >> b) & 1)) for b in range(self.bits)], 1)

    def _bitmaps(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), axis=-1, bitorder="little")
        padded = np.zeros((len(packed), self.words * 8), np.uint8)
        padded[:, : packed.shape[1]] = packed
        return padded.view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Inner products with the query as bitmaps, raised by one constant so that none is negative."""
        total: list[np.ndarray] = []
        for factor, plain, inverse in zip(query.tolist(), self.slices, self.complements, strict=True):
            number, factor = (plain, factor) if factor > 0 else (inverse, -factor)
            shift = 0
            while factor:
                if factor & 1:
                    self._add(total, number, shift)
                factor >>= 1
                shift += 1
        return total

    def _add(self, total: list[np.ndarray], number: np.ndarray, shift: int) -> None:
        while len(total) < shift + self.bits:
            total.append(np.zeros(self.words, np.uint64))
        carry = None
        for k in range(shift, shift + self.bits):
            a, b = total[k], number[k - shift]
            half = a ^ b
            if carry is None:
                total[k], carry = half, a & b
            else:
                total[k], carry = half ^ carry, (a & b) | (half & carry)
        for k in range(shift + self.bits, len(total)):
            if not carry.any():
                return
            total[k], carry = total[k] ^ carry, total[k] & carry
        if carry.any():
            total.append(carry)

    def best(self, query: np.ndarray, k: int, left_out: np.ndarray) -> np.ndarray:
        """Rows with the k highest scores and all rows tied with the last of them."""
        tied = self._bitmaps(~left_out[None])[0] if self.rows else np.zeros(0, np.uint64)
        sure = np.zeros_like(tied)
        for bitmap in reversed(self.scores(query)):
            upper = tied & bitmap
            count = int(np.bitwise_count(sure | upper).sum())
            if count >= k:
                tied = upper
            else:
                sure, tied = sure | upper, tied & ~bitmap
        return np.flatnonzero(np.unpackbits((sure | tied).view(np.uint8), bitorder="little")[: self.rows])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``, exactly.

    Returns (query_id, rank, vec_id, score); ties go to the smaller id. A row is
    never a match of its own id. Components count as floor(256 * x). Vectors that
    are NULL or hold components that are NULL or not finite, also after scaling,
    take no part; shorter vectors count as padded with zeros. Scores beyond 64
    bits are ranked exactly and shown as the largest or smallest long. Repeated
    ids are rows of their own. Every block of queries meets every block of rows
    once.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_column, vector_column)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    index = stored(_blocks(rows.repartition(blocks), BLOCK_ROWS).withColumn("part", F.spark_partition_id()), "slice-blocks")
    last = index.agg(F.max("part")).first()[0] or 0
    # With few blocks, the queries of each are shared out, so that all tasks are about as long and none is idle.
    turns = max(1, -(-4 * spark.sparkContext.defaultParallelism // (last + 1)))
    asked = _blocks(_usable(queries, id_column, vector_column), QUERY_ROWS).withColumnsRenamed({"ids": "query_ids", "numbers": "query_numbers", "width": "query_width", "huge": "query_huge"})
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("query_ids"), F.lit(turns)).cast("int"))
    everywhere = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last))))
    shared = index.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    tasks = (last + 1) * turns
    meetings = everywhere.repartition(tasks, "part", "turn").join(shared.repartition(tasks, "part", "turn"), ["part", "turn"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, slices, numbers = None, None, None
        for batch in batches:
            for query_ids, query_numbers, query_width, query_huge, ids, raw, width, huge in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if known != (ids, width, huge):
                    known, numbers, row_ids = (ids, width, huge), _numbers(raw, width, huge), np.frombuffer(ids, np.int64)
                    slices = None if huge else BitSlices(numbers)
                table = _numbers(query_numbers, query_width, query_huge)
                table = np.pad(table[:, :width], ((0, 0), (0, max(0, width - query_width))))
                out = []
                for query_id, query in zip(np.frombuffer(query_ids, np.int64).tolist(), table, strict=True):
                    if huge or query_huge:
                        found = np.flatnonzero(row_ids != query_id)
                        scores = numbers[found].astype(object) @ query.astype(object)
                    else:
                        found = slices.best(query, k, row_ids == query_id)
                        scores = numbers[found] @ query
                    first = sorted(zip((-scores).tolist(), row_ids[found].tolist(), strict=True))[:k]
                    out += [(query_id, vec_id, max(min(-score, LONG - 1), -LONG), _sortable(-score)) for score, vec_id in first]
                if out:
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in list(zip(*out, strict=True))[:3]), pa.array([row[3] for row in out], pa.binary())], ["query_id", "vec_id", "score", "place"])

    columns = [f"{side}{name}" for side in ("query_", "") for name in ("ids", "numbers", "width", "huge")]
    near = meetings.select(*columns).mapInArrow(search, "query_id long, vec_id long, score long, place binary")
    order = Window.partitionBy("query_id").orderBy(F.desc("place"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
