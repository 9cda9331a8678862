"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

A short item inside a long document has almost no Jaccard similarity to it, so
the search is for containment: the share of the item's word shingles that the
document holds. Items are partitioned by size. Each partition keeps as many of
an item's smallest shingle hashes as its largest item may lack, and one more, so
that a document which contains enough of an item holds at least one of them.
Candidates are verified on the item's full shingle set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.llm.storage import stored
from solvolt.llm.textblocks import SHINGLE_WORDS, shingles, text_blocks, word_hashes

LEAST_CONTAINED = Fraction(3, 4)
#: Text of benchmark items that one pass over the documents searches for at most.
PASS_BYTES = 1 << 25
_SLOT_BITS = 20


class ItemIndex:
    """Shingle sets of items of one shingle width, with a lookup from their smallest hashes per size partition."""

    def __init__(self, sets: list[tuple[object, np.ndarray]], least: Fraction) -> None:
        self.sets, self.least = sets, least
        partitions = defaultdict(list)
        for number, (_, own) in enumerate(sets):
            partitions[len(own).bit_length()].append(number)
        hashes, owners = [], []
        for numbers in partitions.values():
            largest = max(len(sets[n][1]) for n in numbers)
            minima = largest - -(-largest * least.numerator // least.denominator) + 1
            for n in numbers:
                hashes.append(sets[n][1][:minima])
                owners.append(np.full(len(hashes[-1]), n))
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.owners = np.concatenate(hashes)[order], np.concatenate(owners)[order]
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] = True

    def search(self, found: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, object, int, int]]:
        """(text, item, shared, size) for texts whose shingles contain enough of an item."""
        at = np.flatnonzero(self.slots[found >> np.uint64(64 - _SLOT_BITS)])
        at = at[np.isin(found[at], self.hashes)]
        for text in np.unique(np.searchsorted(bounds, at, "right") - 1):
            own = np.unique(found[bounds[text] : bounds[text + 1]])
            hit = np.isin(self.hashes, own, assume_unique=False)
            for n in np.unique(self.owners[hit]):
                item, wanted = self.sets[n]
                shared = int(np.isin(wanted, own, assume_unique=True).sum())
                if shared * self.least.denominator >= len(wanted) * self.least.numerator:
                    yield int(text), item, shared, len(wanted)


def _indexes(items: list[tuple[object, str]], least: Fraction) -> dict[int, ItemIndex]:
    """An index per shingle width: five words, or the whole item where it has fewer."""
    by_width = defaultdict(list)
    for item, text in items:
        for _, offsets, data in text_blocks(pa.array([text], pa.string())):
            words, bounds = word_hashes(offsets, data)
            if len(words):
                width = min(len(words), SHINGLE_WORDS)
                by_width[width].append((item, np.unique(shingles(words, bounds, width)[0])))
    return {width: ItemIndex(sets, least) for width, sets in by_width.items()}


def _item_groups(benchmark: DataFrame, least: Fraction) -> Iterator[Broadcast[dict[int, ItemIndex]]]:
    """The benchmark's items in groups of bounded size, each as an index that fits every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + 2 * total // PASS_BYTES
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(_indexes([(r["item_id"], r["text"]) for r in own], least))


def _search(column: pa.Array, indexes: dict[int, ItemIndex]) -> list[tuple[int, object, int, int]]:
    """(row, item, shared, size) for each text of a column that contains an item."""
    rows = []
    for first, offsets, data in text_blocks(column):
        words, bounds = word_hashes(offsets, data)
        for width, index in indexes.items():
            found = index.search(*shingles(words, bounds, width, short=False))
            rows += [(first + text, item, shared, size) for text, item, shared, size in found]
    return rows


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: Fraction = LEAST_CONTAINED) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles): documents that hold at least ``least`` of an item's shingles.

    Items go to the tasks in groups of bounded size, with one pass over the
    documents for each group, so a large benchmark takes more passes, not more
    memory. NULL and wordless texts on either side match nothing. Repeated rows
    on either side give their pairs each.
    """
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]

    def pairs(indexes: Broadcast[dict[int, ItemIndex]]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if rows := _search(batch.column(1), indexes.value):
                    texts, items, shared, sizes = map(pa.array, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(texts), items, shared, sizes], ["doc_id", "item_id", "shared", "item_shingles"])

        return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, shared long, item_shingles long")

    return reduce(DataFrame.union, map(pairs, _item_groups(benchmark, least)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: Fraction = LEAST_CONTAINED) -> DataFrame:
    """The rows of ``documents``, with all their columns, that contain no benchmark item."""
    text = documents.columns.index("text")

    def without(documents: DataFrame, indexes: Broadcast[dict[int, ItemIndex]]) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                stays[[row for row, *_ in _search(batch.column(text), indexes.value)]] = False
                yield batch.filter(pa.array(stays))

        return documents.mapInArrow(clean, documents.schema)

    for group, indexes in enumerate(_item_groups(benchmark, least)):
        # Stored in between, so that no task holds more than one group of items.
        documents = without(stored(documents, "uncontaminated") if group else documents, indexes)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
