"""The manifest against trees built in one piece. All rows are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from solvolt.llm.manifest import build_manifest, folded, row_hash


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], ways: list[list]) -> str:
    """The root over ``nodes``; ``ways`` lists the leaves below each and gets their siblings."""
    while len(nodes) > 1:
        for i, own in enumerate(ways):
            first = i - i % 8
            for siblings in own:
                siblings.extend(nodes[first:i] + nodes[i + 1 : first + 8])
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        ways = [sum(ways[i : i + 8], []) for i in range(0, len(ways), 8)]
    return nodes[0]


def expected(rows: list[tuple]) -> tuple[dict, str]:
    groups = defaultdict(list)
    for doc_id, lang, text in rows:
        groups[lang].append((doc_id, leaf(doc_id, lang, text)))
    proofs, roots, below = defaultdict(list), [], []
    for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(groups[lang])
        lists = [[] for _ in own]
        roots.append(climb([h for _, h in own], [[x] for x in lists]))
        below.append(lists)
        for (doc_id, h), siblings in zip(own, lists, strict=True):
            proofs[doc_id].append((h, roots[-1], siblings))
    return proofs, climb(roots, below)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 513, "é": 8, "": 1, None: 9, "Z": 65, **{f"l{i}": 2 for i in range(9)}}, {"de": 4100, "en": 512}])
def test_roots_and_proofs_equal_whole_trees(spark, sizes):
    rows = [(7 * i - 50, lang, None if i % 11 == 0 else f"Text {i} é") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, lang string, text string, hash string")
    manifest = build_manifest(table, ["doc_id", "lang", "text"], "lang", "doc_id")
    proofs, root = expected(rows)
    assert manifest.root() == root
    got = manifest.proofs().withColumn("folded", folded(F.col("leaf"), F.col("path"))).collect()
    found = defaultdict(list)
    for r in got:
        assert r.root == r.folded == root
        found[r.doc_id].append((r.leaf, r.subroot, "".join(step.others for step in r.path)))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted((a, b, "".join(c)) for a, b, c in v) for k, v in proofs.items()}


def test_altered_rows_do_not_verify_and_repeated_rows_count_each(spark):
    table = spark.createDataFrame([(1, "en", "A"), (1, "en", "A"), (2, None, None)], "doc_id long, lang string, text string")
    manifest = build_manifest(table, ["doc_id", "lang", "text"], "lang", "doc_id", {"seen": row_hash(["doc_id", "lang", F.lower("text")])})
    got = manifest.proofs().select("doc_id", (folded(F.col("seen"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert sorted((r.doc_id, r.same) for r in got) == [(1, False), (1, False), (2, True)]
    empty = build_manifest(table.limit(0), ["doc_id", "lang", "text"], "lang", "doc_id")
    assert empty.root() is None and empty.proofs().count() == 0
