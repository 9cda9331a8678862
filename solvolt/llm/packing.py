"""Token sequences of a fixed length, filled as full as the documents allow.

Texts are cut into pieces of at most one sequence. How pieces combine depends
on their lengths alone, so the plan is made from a histogram with at most one
entry per length. It follows minimum bin slack: a subset-sum search over bitsets
finds the fullest combination that holds the longest remaining piece, and the
combination is used as often as the counts permit. Each piece then finds its
place from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solvolt.llm.storage import stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: A text's only special token; its id follows those of the rank file.
SPECIAL = "<|endoftext|>"
#: How the byte-level vocabulary splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """The byte-level tokenizer of a rank file, with the same tokenizer's JSON file beside it.

    Its files are read once and then travel with it. ``SPECIAL`` in a text is one token.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as ranks, open(f"{os.path.splitext(path)[0]}.json", "rb") as model:
            self.ranks, self.model = ranks.read(), model.read()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    @cached_property
    def _thorough(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.model)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The fast one gives up on runs of about a million blanks.
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each text's tokens and an end token, cut into pieces.

    Only texts of more than ``size`` tokens are cut, and only their first piece
    may be shorter. A NULL or empty text is its end token alone. Repeated rows
    give their pieces each.
    """

    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.value
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = np.append(tokenizer.encode(text.as_py() or ""), END_TOKEN).astype("<u4")
                    first = len(tokens) % size or size
                    for piece, start in enumerate([0, *range(first, len(tokens), size)] if len(tokens) > size else [0]):
                        own = tokens[start : (start + size if start else first)]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(own))
                        sums.append(zlib.crc32(own.tobytes()))
                        if with_ids:
                            ids.append(own)
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The combination of available lengths with the least slack that holds the longest one.

    Bit s of a bitset says that the lengths seen so far can add up to s. The
    search ends early at a perfect fit.
    """
    longest = max(counts)
    room = capacity - longest
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            wider = reached | (reached << length & within)
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen = [longest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Places for all pieces: pieces number ``first`` to the next row's of a length lie in sequences from ``sequence`` on, at ``offset``."""
    left, taken = {k: n for k, n in counts.items() if n > 0}, dict.fromkeys(counts, 0)
    rows, sequences = [], 0
    while left:
        chosen = fullest(left, capacity)
        need = {length: chosen.count(length) for length in chosen}
        times = min(left[length] // n for length, n in need.items())
        offset = 0
        for length in chosen:
            rows.append((length, taken[length], sequences, offset))
            taken[length] += times
            offset += length
        for length, n in need.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset: each in one sequence of at most ``capacity``, without gaps from 0.

    ``length`` must be from 1 to ``capacity``. Pieces that fill a sequence alone
    are numbered after all others by the same rule. An empty table stays empty.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A length that many pieces share is numbered in parts, which follow one another.
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*key), F.lit(parts)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in salted.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))
    numbered = salted.withColumn("number", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*key))).join(sizes.select("length", "salt", "before"), ["length", "salt"])
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        span = int(table["first"].max(initial=0)) + 1
        starts = table["length"] * span + table["first"]
        for batch in batches:
            number = batch.column(len(columns)).to_numpy()
            length = batch.column(columns.index("length")).to_numpy()
            at = np.searchsorted(starts, length * span + np.minimum(number, span - 1), "right") - 1
            sequence = table["sequence"][at] + number - table["first"][at]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(sequence), pa.array(table["offset"][at])], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*columns, (F.col("number") - 1 + F.col("before")).alias("number")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1,024 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(stored(token_pieces(documents, path, with_ids=False), "pieces"))
