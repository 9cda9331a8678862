"""Groups of near-duplicate documents by SetSketch registers, verified on full shingle sets.

A document is its set of word shingles. Equal sets are first reduced to one
each. A SetSketch holds, per register, the smallest of exponentially spread
hashes, truncated to a logarithmic scale: registers of a union are the larger
ones of both parts, and two sets agree in a register about as often as they
share elements. Sets that agree in a whole band of registers meet in a bucket.
For a pair that met, the likelihood of all its registers together rules out
what is clearly no duplicate, and the rest is compared shingle by shingle.

A bucket is never gathered: its rows lie sorted over as many tasks as needed. Each
row first meets the most copied text of its bucket. Then small buckets are compared
whole, once. Large ones are sorted by other registers, a share of them per search, and
neighbours that are not connected yet are compared, for as long as this links many. What
large buckets then still hold apart, such as pages with one long template in common, is
joined exactly on the shingles that few documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvolt.llm.storage import stored
from solvolt.llm.textblocks import mix, shingles, text_blocks, word_hashes

#: Duplicates share at least this percentage of their union.
LEAST_PERCENT = 75
BANDS = 36
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: Scale and rate of the registers; values fit 16 bits for sets of up to 10**18 elements.
BASE = 1.001
RATE = 20.0
#: Rows compared with each row of a bucket: all in buckets up to WHOLE rows, else the nearest NEIGHBOURS on either side.
WHOLE = 16
NEIGHBOURS = 2
#: A search looks through the large buckets of every fourth band; one that links fewer than a hundredth of the nodes is the last.
BAND_STEP = 4
FEW_LINKS = 0.01
#: Bits of the bitmap that picks the texts worth shuffling: 8 MB at any corpus size.
PICKED_BITS = 1 << 26
BITMAP_BITS = 1 << 15
#: A pair is ruled out if its registers are exp(-12) times as likely at the least similarity as at their best one.
RULED_OUT = 12.0

_SEEDS = np.random.default_rng(75).integers(1, 1 << 63, (2, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch of each text that has shingles: one row of 16-bit registers each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    least = np.empty((REGISTERS, len(starts)), np.uint64)
    for k in range(REGISTERS if len(starts) else 0):
        least[k] = np.minimum.reduceat((found ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)
    spread = -np.log1p(-(least.T.astype(np.float64) + 1) / 2.0**64.0001) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of most joint likelihood for each pair of sketches, and how far the threshold's log likelihood falls behind it."""
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    threshold = LEAST_PERCENT / 100
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.concatenate([np.linspace(0, 1, 101)[None, :] * most, np.minimum(threshold, most)], axis=1)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = exceeds(share - (1 - share) * grid), exceeds(1 - share - share * grid)
    fit = larger * np.log(up) + smaller * np.log(down) + (a.shape[1] - larger - smaller) * np.log(np.clip(1 - up - down, 1e-9, 1))
    best = fit[:, :-1].argmax(axis=1)
    rows = np.arange(len(a))
    return grid[rows, best], fit[rows, best] - fit[:, -1]


def shingle_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers) per row: set size, a 128-bit fingerprint of the set, its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column(1)):
                found, bounds = shingles(*word_hashes(offsets, data))
                sizes, prints = np.zeros(len(bounds) - 1, np.int64), np.zeros((2, len(bounds) - 1), np.uint64)
                for i in np.flatnonzero(np.diff(bounds)):
                    own = np.unique(found[bounds[i] : bounds[i + 1]])
                    sizes[i] = len(own)
                    prints[:, i] = np.sum(mix(own), dtype=np.uint64), np.sum(mix(own ^ _SEEDS[0, 0]), dtype=np.uint64)
                sketches = np.zeros((len(sizes), REGISTERS), "<u2")
                sketches[sizes > 0] = registers(found, bounds)
                rows = pa.array([x.tobytes() for x in sketches], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), pa.array(sizes), *map(pa.array, prints.view(np.int64)), rows], ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _bucket_rows(nodes: DataFrame, *columns: Column | str) -> DataFrame:
    """A row per node and band: the bucket that its registers fall into, and the given columns, which may use ``band``."""
    width = 2 * BAND_REGISTERS
    bands = nodes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
    return bands.select(F.expr(f"xxhash64(band, substring(registers, {width} * band + 1, {width}))").alias("bucket"), *columns)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _hub_meetings(nodes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each node and the most copied node of each of its buckets."""
    ordered = _bucket_rows(nodes, (-F.col("copies")).alias("order"), "node").repartitionByRange("bucket", "order", "node").sortWithinPartitions("bucket", "order", "node")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            if batch.num_rows:
                bucket, node = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
                first = np.concatenate([[True], bucket[1:] != bucket[:-1]])
                hub = node[first][np.cumsum(first) - 1]
                held = np.array([bucket[-1:], hub[-1:]])
                yield _pairs(hub[~first], node[~first])

    return ordered.select("bucket", "node").mapInArrow(meet, "a long, b long").where("a < b").distinct()


def _neighbour_meetings(nodes: DataFrame, turn: int) -> DataFrame:
    """Distinct pairs (a, b) of unconnected nodes close to each other in a bucket.

    ``turn`` chooses the large buckets and the order inside them. Small buckets
    are compared whole in turn 1, so later turns leave them out.
    """
    width = 2 * BAND_REGISTERS
    tail = F.expr(f"substring(concat(registers, registers), {width} * ((band + {2 * turn - 1}) % {BANDS}) + 1, {2 * width})").alias("tail")
    chosen = F.expr(f"CAST(band % {BAND_STEP} = {turn % BAND_STEP} AS LONG)").alias("chosen")
    rows = _bucket_rows(nodes, tail, "node", "component", chosen)
    rows = rows if turn == 1 else rows.where("chosen = 1")
    ordered = rows.repartitionByRange("bucket", "tail", "node").sortWithinPartitions("bucket", "tail", "node")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            old = held.shape[1]
            bucket, node, component, chosen = table = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            first = np.concatenate([[True], bucket[1:] != bucket[:-1]])
            small = np.diff(np.append(np.flatnonzero(first), len(bucket)))[np.cumsum(first) - 1] <= WHOLE
            a, b = [], []
            for lag in range(1, min(WHOLE, len(bucket))):
                at = np.arange(max(old - lag, 0), len(bucket) - lag)
                wanted = np.where(small[at], turn == 1, (chosen[at] == 1) & (lag <= NEIGHBOURS))
                at = at[(bucket[at + lag] == bucket[at]) & (component[at + lag] != component[at]) & wanted]
                a.append(node[at])
                b.append(node[at + lag])
            held = table[:, -WHOLE + 1 :]
            if a:
                yield _pairs(np.concatenate(a), np.concatenate(b))

    return ordered.select("bucket", "node", "component", "chosen").mapInArrow(meet, "a long, b long").distinct()


def _crowded(nodes: DataFrame) -> DataFrame:
    """(node, component, n_shingles) of nodes in buckets too large to compare whole, unless these are connected already."""
    rows = _bucket_rows(nodes, "node", "component")
    large = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where(f"n > {WHOLE} AND low < high")
    return nodes.select("node", "component", "n_shingles").join(rows.join(large, "bucket", "left_semi"), "node", "left_semi")


def _rare_meetings(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of unconnected nodes of the crowd; no pair of at least the least similarity is missing.

    Shingles that components share are put in one order, the rarest first. From
    the first shingle that two sets have in common, each must have as many left
    as they need to share. So a common template, which comes last, brings only
    those together that it makes similar enough by itself. Shingles with the same
    holders, such as those of one passage, bring the same pairs together and are
    joined as one.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                part = batch.slice(low, 100)
                found = [np.frombuffer(own.as_buffer(), np.int64) for own in part.column(3)]
                at = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
                yield pa.RecordBatch.from_arrays([*(part.column(k).take(at) for k in range(3)), pa.array(np.concatenate(found))], ["node", "component", "size", "shingle"])

    held = crowd.join(sets, "node").select("node", "component", "n_shingles", "shingles").mapInArrow(spread, "node long, component long, size long, shingle long")
    holders = F.bit_xor(F.xxhash64("node")).alias("held_by")
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders"), holders, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), "held_by", "shingle"))
    ranked = held.join(shared.select("shingle", "holders", "held_by"), "shingle").withColumn("left", left).where(f"100 * left >= {LEAST_PERCENT} * size")
    ranked = stored(ranked.groupBy("node", "component", "size", "held_by").agg(F.max("left").alias("left")), "rare-shingles")
    # Of two similar sets, the smaller one shares the larger part of itself.
    smaller = ranked.where(f"{100 + LEAST_PERCENT} * left >= {2 * LEAST_PERCENT} * size")
    enough = f"""x.component != y.component AND (x.size < y.size OR x.size = y.size AND x.node < y.node)
        AND {100 + LEAST_PERCENT} * least(x.left, y.left) >= {LEAST_PERCENT} * (x.size + y.size)"""
    met = smaller.alias("x").join(ranked.alias("y"), F.expr(f"x.held_by = y.held_by AND {enough}"))
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose registers do not rule out the least similarity."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = [np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, REGISTERS) for k in (2, 3)]
                best, behind = likely_similarity(*sketches, batch.column(4).to_numpy().astype(float), batch.column(5).to_numpy().astype(float))
                yield batch.select([0, 1]).filter(pa.array((100 * best >= LEAST_PERCENT) | (behind <= RULED_OUT)))

    sides = [nodes.select(F.col("node").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("n_shingles").alias(f"size_{side}")) for side in "ab"]
    alike = F.expr(f"100 * least(size_a, size_b) >= {LEAST_PERCENT} * greatest(size_a, size_b)")
    joined = pairs.join(sides[0], "a").join(sides[1], "b").where(alike).select("a", "b", "registers_a", "registers_b", "size_a", "size_b")
    return joined.mapInArrow(judge, "a long, b long")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the wanted documents: their whole sets, sorted.

    A bitmap of hashed ids, of fixed size, goes to every task, so that other
    texts aren't shuffled; what it lets through by chance falls out in the join.
    """
    spark = documents.sparkSession
    slot = F.pmod(F.xxhash64("node"), F.lit(PICKED_BITS))
    parts = wanted.select(slot.alias("slot")).groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits"))
    picked = np.zeros((PICKED_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.collect():
        picked[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(picked.ravel())

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            batch = batch.select([0, 1]).filter(pa.array(shared.value[slots >> 3] >> (slots & 7) & 1 == 1))
            for first, offsets, data in text_blocks(batch.column(1)):
                found, bounds = shingles(*word_hashes(offsets, data))
                sets = [np.unique(found[low:high]).tobytes() for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").select("node", "text", slot.alias("slot"))
    return texts.mapInArrow(full_sets, "node long, shingles binary").join(wanted, "node", "left_semi").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= LEAST_PERCENT * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "set_a"}), "a").join(sets.withColumnsRenamed({"node": "b", "shingles": "set_b"}), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node reachable.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shorten by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select("node", F.least("node", "other").alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("least"))
        moved = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "least").alias("component"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(moved.join(onward, "component").select("node", "old", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels


def _joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after new links; only components that these connect are searched again."""
    ends = [labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component")) for side in "ab"]
    between = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b")).where("a != b").distinct()
    wider = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(labels.join(wider, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), "labels")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Two documents are linked if they share at least ``LEAST_PERCENT`` of the
    union of their sets of five-word shingles; a text of fewer words is one
    shingle. ``component_id`` is the smallest doc_id that links lead to, and
    only that document is ``kept``. NULL and wordless texts have no shingles and
    link with nothing. Rows with the same doc_id count as one node.
    """
    rows = stored(shingle_sets(documents), "sketches")
    alike = ["set_a", "set_b", "n_shingles"]
    heads = rows.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    heads = stored(heads, "distinct-sets")
    sketches = rows.select(F.col("doc_id").alias("node"), *alike, "registers").join(heads, ["node", *alike]).select("node", "n_shingles", "copies", "registers")
    nodes = stored(sketches.dropDuplicates(["node"]), "nodes")
    meetings = stored(_hub_meetings(nodes), "meetings")
    # Who meets no hub is alone in every bucket, and stays so in every order.
    social = stored(nodes.join(_ends(meetings), "node", "left_semi"), "social-nodes")
    sets = stored(_full_sets(documents, social.select("node")), "shingle-sets")

    labels, turn = social.select("node", F.col("node").alias("component")), 0
    while True:
        new = stored(_verified(_likely(meetings, social), sets), "links")
        found = new.count()
        if found:
            labels = _joined_labels(labels, new)
        if turn and found <= FEW_LINKS * social.count():
            break
        turn += 1
        met = meetings if turn == 1 else met.union(meetings)
        meetings = stored(_neighbour_meetings(social.join(labels, "node"), turn).join(met, ["a", "b"], "left_anti"), "meetings")
    crowd = stored(_crowded(social.join(labels, "node")), "crowd")
    if not crowd.isEmpty():
        new = stored(_verified(_rare_meetings(crowd, sets), sets), "links")
        if not new.isEmpty():
            labels = _joined_labels(labels, new)
    heads = heads.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = rows.drop("registers").join(heads.select(*alike, "component"), alike, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
