"""Merkle manifest of a dataset: one hash that stands for all rows, and short proofs for single rows.

Rows are the leaves of one tree per group, and the groups' roots the leaves of a
last tree. Eight neighbours at a time become one node. Only every third level
is stored: a stored node stands for an aligned subtree of up to 512 stored
nodes below it. To prove a row, the levels in between are computed again from
those, one subtree at a time; the siblings on the row's way up are given out and
the rest is forgotten. No step holds more than one subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvolt.llm.storage import stored

FAN_OUT = 8
SKIPPED_LEVELS = 3
SUBTREE = FAN_OUT**SKIPPED_LEVELS

#: Siblings on the way up: the node stands after ``place`` hashes of ``others``.
PATH = "array<struct<place: int, others: string>>"


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256 over the columns' values in their order, each as its length in bytes, a colon and the text; NULL is ``-``."""

    def entry(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def _next_level(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(nodes), FAN_OUT)]


def _levels(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """A subtree's levels from its stored nodes up to the node that is stored above them.

    A subtree that is the whole tree ends at the first level of one node; others
    have all levels, even if they hold a single node.
    """
    levels = [nodes]
    for _ in range(SKIPPED_LEVELS):
        if whole_tree and len(levels[-1]) == 1:
            break
        levels.append(_next_level(levels[-1]))
    return levels


def _subtrees(nodes: DataFrame, *carried: str) -> DataFrame:
    """Stored nodes gathered by the subtree they form: (tree, position, size, nodes)."""
    members = F.sort_array(F.collect_list(F.struct("position", "hash", *carried)))
    return nodes.groupBy("tree", F.expr(f"position div {SUBTREE}").alias("above"), "size").agg(members.alias("nodes")).withColumnRenamed("above", "position")


def _stored_above(nodes: DataFrame) -> DataFrame:
    """The next stored level of every tree; a finished tree keeps its root."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = batch.column(3).to_pylist(), batch.column(2).to_pylist()
            tops = [_levels(own, size <= SUBTREE)[-1][0] for own, size in zip(hashes, sizes, strict=True)]
            above = [-(-size // SUBTREE) for size in sizes]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(above, pa.int64()), pa.array(tops, pa.string())], ["tree", "position", "size", "hash"])

    return _subtrees(nodes).select("tree", "position", "size", "nodes.hash").mapInArrow(climb, "tree string, position long, size long, hash string")


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place in their tree and the tree's size, however large one tree is.

    Rows are dealt out by ranges and counted within; the counts of each range
    then say where the next one begins.
    """
    ordered = leaves.repartitionByRange("tree", *order, "hash").sortWithinPartitions("tree", *order, "hash")
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id())
    ordered = stored(ordered, "manifest-leaves")
    ranges = ordered.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "tree", "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy("tree")).alias("size")
    )
    # One row per range and tree in it: as few as the leaves' tasks and trees.
    placed = ordered.join(ranges, ["tree", "range"])
    return placed.withColumn("position", F.col("at") - F.col("first") + F.col("before")).drop("at", "range", "first", "before")


@dataclass(frozen=True)
class Forest:
    """Stored levels of some trees, leaves first; the last has one node per tree, its root."""

    levels: list[DataFrame]
    carried: list[str]

    def roots(self) -> DataFrame:
        """(tree, root)"""
        return self.levels[-1].select("tree", F.col("hash").alias("root"))

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """Every leaf with its carried columns and ``path``, its siblings up to the root, lowest first.

        ``above`` (tree, path) continues the paths of each tree beyond its root.
        """
        paths = above if above is not None else self.levels[-1].select("tree", F.array().cast(PATH).alias("path"))
        paths = paths.withColumn("position", F.lit(0).cast("long"))
        for nodes in reversed(self.levels[:-1]):
            carried = self.carried if nodes is self.levels[0] else []
            paths = _paths_below(_subtrees(nodes, *carried).join(paths, ["tree", "position"]), nodes, carried)
        return paths


def _paths_below(subtrees: DataFrame, nodes: DataFrame, carried: list[str]) -> DataFrame:
    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    names = ["position", "hash", *carried]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column(2).slice(row, 1).flatten()
                size, upper = batch.column(1)[row].as_py(), batch.column(3)[row].as_py()
                levels = _levels(own.field("hash").to_pylist(), size <= SUBTREE)
                # Nodes of one run share their way up from there.
                ways = [upper]
                for level in reversed(levels[:-1]):
                    ways = [[_step(level, i), *ways[i // FAN_OUT]] for i in range(len(level))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row] * len(own))), *[own.field(name) for name in names], pa.array(ways, path_type)], ["tree", *names, "path"])

    path_type = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
    schema = ", ".join(["tree string", *[f"`{name}` {kinds[name]}" for name in names], f"path {PATH}"])
    return subtrees.select("tree", "size", "nodes", "path").mapInArrow(descend, schema)


def _step(level: list[str], i: int) -> dict:
    first = i - i % FAN_OUT
    return {"place": i - first, "others": "".join(level[first:i] + level[i + 1 : first + FAN_OUT])}


def build_forest(leaves: DataFrame, order: list[str], carried: list[str] | None = None) -> Forest:
    """Trees over ``leaves`` (tree, hash and others), each in the order of the columns ``order``, ties by hash."""
    carried = carried or []
    levels = [_numbered(leaves.select("tree", "hash", *dict.fromkeys([*order, *carried])), order)]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(levels) == 1:
        levels.append(stored(_stored_above(levels[-1]), "manifest-level"))
        largest = -(-largest // SUBTREE)
    return Forest(levels, carried)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""

    def join(node: Column, step: Column) -> Column:
        cut = step["place"] * 64
        return F.sha2(F.concat(F.substr(step["others"], F.lit(1), cut), node, F.substr(step["others"], cut + 1)), 256)

    return F.aggregate(path, leaf, join)


@dataclass(frozen=True)
class Manifest:
    """A forest with one tree per group, and the tree over their roots."""

    groups: Forest
    top: Forest

    def root(self) -> str | None:
        """The hash of the whole dataset; None for an empty one."""
        row = self.top.roots().first()
        return row and row["root"]

    def proofs(self) -> DataFrame:
        """Each row's carried columns, leaf, path to the dataset's root, subroot and root."""
        tops = self.top.proofs().select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "path")
        proven = self.groups.proofs(tops.select("tree", "path")).join(tops.select("tree", "subroot"), "tree")
        return proven.select(*self.groups.carried, F.col("hash").alias("leaf"), "path", "subroot", F.lit(self.root()).alias("root"))


def build_manifest(rows: DataFrame, columns: list[str], group: str, order: str, carried: dict[str, Column] | None = None) -> Manifest:
    """Hash ``columns`` of every row into a tree per value of ``group``, rows ascending by ``order``.

    Groups ascend by their UTF-8 bytes, NULL first. Repeated rows are leaves
    each. ``carried`` names further columns to store with the leaves.
    """
    carried = carried or {}
    # "" is the NULL group; the sign before others keeps an empty value apart and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row_hash(columns).alias("hash"), order, *[value.alias(name) for name, value in carried.items()])
    groups = build_forest(stored(leaves, "manifest-rows"), [order], [order, *carried])
    subroots = groups.roots().select(F.lit("").alias("tree"), F.col("root").alias("hash"), F.col("tree").alias("group"))
    return Manifest(groups, build_forest(subroots, ["group"], ["group"]))
