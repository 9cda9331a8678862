"""Trie of the beginnings that conversations share, from vertical bitmaps.

Conversations are taken in ranges of their ids. For each range, an index holds
one bitmap per position and turn: the conversations with that turn there. From
the root down, the bitmap of a node and those of the next position give its
children, and a population count their sizes. A node is known everywhere by the
digest of its turns, so the tries of all ranges add up to one, however many
conversations share a beginning. Texts are left behind at the start; what moves
is a digest per turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvolt.llm.storage import stored

#: A range ends with the conversation that reaches one of these.
RANGE_CONVERSATIONS = 4096
RANGE_TURNS = 1 << 17
ROWS = 10_000

ROOT = bytes(16)
#: A node of a range's trie, or with n_convs NULL, a conversation's passage through a node.
PART = {"node": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "n_convs": "long", "n_bytes": "long", "ends": "string"}

Turn = tuple[bytes, int]


def _child(node: bytes, turn: bytes) -> bytes:
    return md5(node + turn).digest()


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def range_trie(conversations: list[tuple[int, list[Turn]]]) -> Iterator[tuple]:
    """``PART`` rows of conversations in ascending order of their ids, each with its turns' digests and sizes."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        ended[len(turns)] |= 1 << i
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << i
    waiting = [(ROOT, None, 0, 0, (1 << len(conversations)) - 1)]
    while waiting:
        node, parent, depth, size, members = waiting.pop()
        ids = [conversations[i][0] for i in _bits(members)]
        over = members & ended[depth]
        ends = ",".join(str(conversations[i][0]) for i in _bits(over)) or None
        yield node, parent, depth, ids[0], members.bit_count(), size, ends
        for conv_id in ids:
            yield node, None, depth, conv_id, None, None, None
        left = members & ~over
        while left:
            turn, size = conversations[(left & -left).bit_length() - 1][1][depth]
            inside = left & postings[depth, turn]
            waiting.append((_child(node, turn), node, depth + 1, size, inside))
            left ^= inside


def _single_path(conv_id: int, turns: Iterator[Turn]) -> Iterator[tuple]:
    """The trie of one conversation, turn by turn: each node has one member."""
    node, parent, depth, size = ROOT, None, 0, 0
    for turn, next_size in turns:
        yield node, parent, depth, conv_id, 1, size, None
        yield node, None, depth, conv_id, None, None, None
        node, parent, depth, size = _child(node, turn), node, depth + 1, next_size
    yield node, parent, depth, conv_id, 1, size, str(conv_id)
    yield node, None, depth, conv_id, None, None, None


def _tries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut ordered rows (conv_id, digest, size) into ranges; a very long conversation passes through without being held."""
    waiting, held = [], 0
    for conv_id, own in groupby(rows, itemgetter(0)):
        turns = ((turn, size) for _, turn, size in own if turn is not None)
        start = list(islice(turns, RANGE_TURNS))
        if len(start) == RANGE_TURNS:
            # The range before it ends here, so that ranges never overlap.
            if waiting:
                yield from range_trie(waiting)
                waiting, held = [], 0
            yield from _single_path(conv_id, chain(start, turns))
            continue
        waiting.append((conv_id, start))
        held += len(start)
        if len(waiting) == RANGE_CONVERSATIONS or held >= RANGE_TURNS:
            yield from range_trie(waiting)
            waiting, held = [], 0
    if waiting:
        yield from range_trie(waiting)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in PART.items()])
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    parts = _tries(rows)
    while block := list(islice(parts, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*block, strict=True), schema.types, strict=True)], schema=schema)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per distinct beginning. ``ends``: (node, first_end, ends), ids of the conversations that end there.

    The ids of one node may be spread over several rows; ordered by first_end,
    they ascend from row to row and within each, separated by commas.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over ``turns`` (conv_id, turn, role, text), the turns of a conversation ordered by ``turn``, NULL first.

    A NULL role or text is empty; repeated rows are turns each; equal turn
    numbers are ordered by content. ``conversations`` (conv_id) may name further
    ones without any turn; they end at the root. Nodes have conv_id, the smallest
    id among their conversations, depth, parent_conv_id, n_convs, n_children,
    n_leaves, and saved_bytes: what the node and those below it hold in texts
    beyond the first copy.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), content.alias("content"), F.octet_length(text).alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = stored(rows, "trie-turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    parts = stored(ordered.select("conv_id", "content", "size").mapInArrow(_parts, ", ".join(map(" ".join, PART.items()))), "trie-parts")

    found = parts.where("n_convs IS NOT NULL")
    sizes = [F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("n_bytes").alias("n_bytes")]
    nodes = stored(found.groupBy("node").agg(*sizes), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    # A node counts for its first conversation. On that one's way up, every node gets the sum of what lies below.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    ways = parts.where("n_convs IS NULL").select("conv_id", "depth", "node")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = own.unionByName(ways, allowMissingColumns=True).select("node", F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"))
    sums = sums.where("node IS NOT NULL AND leaf + saved IS NOT NULL").groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    complete = nodes.join(sums, "node").join(parents, "parent", "left")
    ends = found.where("ends IS NOT NULL").select("node", F.substring_index("ends", ",", 1).cast("long").alias("first_end"), "ends")
    return PrefixTrie(complete.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ending conversations, ids ascending and separated by commas.

    Ids pass through one row at a time, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((node, ids) for batch in batches for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        digests = ((node, _joined_digest(ids for _, ids in own)) for node, own in groupby(rows, itemgetter(0)))
        while block := list(islice(digests, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in block], pa.binary()), pa.array([x[1] for x in block])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def _joined_digest(parts: Iterator[str]) -> str:
    state = sha256(next(parts).encode())
    for part in parts:
        state.update(f",{part}".encode())
    return state.hexdigest()
