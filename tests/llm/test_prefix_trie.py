"""The trie of conversations against a plain one. All turns are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from solvolt.llm import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    rows = []
    for path, own in members.items():
        below = [x for x in members if x[: len(path)] == path]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = [i for i in own if len(conversations[i]) == len(path)]
        parent = members[path[:-1]][0] if path else None
        children = sum(bool(x) and x[:-1] == path for x in members)
        rows.append((own[0], len(path), parent, len(own), children, len(leaves), saved, ends))
    return sorted(rows, key=str)


@pytest.mark.parametrize("limits", [(4096, 1 << 17), (3, 7)])
def test_nodes_and_ends_equal_a_plain_trie(spark, monkeypatch, limits):
    monkeypatch.setattr(prefix_trie, "RANGE_CONVERSATIONS", limits[0])
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", limits[1])
    rng = np.random.default_rng(8)
    conversations = {int(i) * 3 - 30: [("user" if k % 2 else "bot", str(rng.choice(["a", "é", ""]))) for k in range(rng.integers(1, 12))] for i in range(60)}
    conversations |= {500: [("", ""), ("", "x")], 501: [], 502: [], 503: conversations[0], 504: conversations[0]}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    digests = {bytes(r.node): r.ends_sha256 for r in prefix_trie.end_digests(trie.ends).collect()}
    ends = defaultdict(list)
    for r in trie.ends.orderBy("first_end").collect():
        ends[bytes(r.node)] += map(int, r.ends.split(","))
    got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ends[bytes(r.node)]) for r in trie.nodes.collect()]
    assert sorted(got, key=str) == plain_trie(conversations)
    assert digests == {node: sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in ends.items() if ids}


def test_an_empty_table_has_no_nodes(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == trie.ends.count() == prefix_trie.end_digests(trie.ends).count() == 0
