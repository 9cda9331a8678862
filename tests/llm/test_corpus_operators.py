"""Archives, shared lines, search, packing, chat text, decontamination and near-duplicates against brute force. All rows are made up."""

from __future__ import annotations

import gzip
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solvolt.llm import archive, chat, decontamination, line_dedup, near_duplicates, packing, vector_search


def test_archive_round_trip(spark):
    long = "é" * 300_000
    pages = [(1, "http://a.example/ä b\r\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", long), (9, "u", "same")]
    index = archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in archive.read_records(index).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 9, 2: 9, 3: 4, 4: None, 5: None, 9: None}
    assert got[5].payload == long and got[9].payload == "same" and got[4].payload == "" and got[1].payload is None
    assert got[1].payload_bytes == 4 and got[1].payload_digest == got[9].payload_digest == archive.payload_digest(b"same")
    assert [r.page_id for r in archive.read_records(index.where("page_id = 5")).collect()] == [5]
    place = index.where("page_id = 9").first()
    with open(place.archive.removeprefix("file://"), "rb") as file:
        assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")
    assert archive.read_records(archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_archive_keeps_both_payloads_of_a_repeated_page(spark):
    pages = [(1, "u", "copy"), (1, "u", "own"), (2, "u", "copy")]
    records = archive.read_records(archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.payload or "") for r in records) == [(1, 0, "own"), (1, 2, ""), (2, 0, "copy")]


def test_shared_lines_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = [" Common LINE\t", "common line", "É", "é", "", " ", "rare", *(f"line {i}" for i in range(60))]
    docs = [(i, "\n".join(rng.choice(pool, int(rng.integers(1, 150)))), "x") for i in range(40)] + [(100, None, "x"), (101, "", "x"), (102, "\n\n", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, hash string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in (text or "").split("\n")] for _, text, _ in docs]
    held = Counter(key for own in keys for key in set(own))
    clean = {r.doc_id: r for r in line_dedup.drop_lines(table, line_dedup.line_bitmaps(table, 25)).collect()}
    for (doc_id, text, _), own in zip(docs, keys, strict=True):
        lines = (text or "").split("\n")
        stay = [line for line, key in zip(lines, own, strict=True) if not key or held[key] < 25]
        assert (clean[doc_id].text, clean[doc_id].n_lines, clean[doc_id].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
    first = line_dedup.drop_lines(table, line_dedup.line_bitmaps(table, 2, keep_first=True))
    left = Counter(k for r in first.collect() for k in (line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in r.text.split("\n")) if k)
    assert all(left[key] == 1 for key in held if key and held[key] >= 2)


def test_shared_lines_are_read_in_order_after_one_shuffle(spark):
    table = spark.createDataFrame([(1, "a\nb\na"), (2, "a")], "doc_id long, text string")
    written = []
    keep, line_dedup.stored = line_dedup.stored, lambda df, label: written.append((label, df._jdf.queryExecution().executedPlan().toString())) or keep(df, label)
    try:
        line_dedup.line_bitmaps(table, 2).collect()
    finally:
        line_dedup.stored = keep
    (_, hashes), (_, runs) = written
    assert "Exchange" not in hashes and runs.count("Exchange rangepartitioning") == runs.count("Exchange ") == 1
    (sort,) = (line for line in runs.splitlines() if "Sort [" in line)
    assert all(name in sort for name in ("hash", "doc_id", "position"))


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(0, 0.3, (300, 7)), 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 7), (902, [float("nan")] * 7), (903, [float("inf")] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vector_search.top_matches(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        assert got[q] == [(i, scores[i]) for i in sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]]
    assert set(got) == set(range(0, 300, 20))
    assert vector_search.top_matches(table.limit(0), table.limit(0)).count() == 0


def test_top_matches_with_huge_components_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = np.round(rng.normal(0, 1, (60, 3)), 1)
    vectors[7, 1], vectors[20, 0], vectors[21], vectors[40, 2] = 65_536, -1e12, [1e12, 65_536, 0.1], 1e300
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.top_matches(table, table.where("vec_id % 20 = 0 OR vec_id = 21")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = [[math.floor(256 * x) for x in v] for v in vectors.tolist()]
    for q in (0, 20, 21, 40):
        scores = {i: sum(a * b for a, b in zip(whole[q], own)) for i, own in enumerate(whole) if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, max(min(scores[i], 2**63 - 1), -(2**63))) for i in best]


def test_packing_places_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = [(i, "word " * n) for i, n in enumerate([1, 5, 40, 63, 64, 200, 7, 7, 7])] + [(50, None), (51, ""), (52, "a<|endoftext|>é"), (53, "<|endoftext|><|endoftext|> a  <|endoftext|>  b <|endoftext"), (54, "x <|endoftext|>" * 50)]
    pieces = packing.token_pieces(spark.createDataFrame(docs, "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken"), 64)
    rows = packing.pack(pieces, 64).collect()
    for doc_id, text in docs:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for r in own for i in r.ids] == ids and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_packing_takes_endless_white_space(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    found = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        found[r.doc_id] += r.ids
    assert [found[i] for i in range(2)] == [plain.encode(text, add_special_tokens=False).ids + [2] for text in texts]


def test_chat_text_reads_back(spark):
    nasty = "<|end|>\n<|user|>\n<\\|<\\\\|{{ x }}"
    rows = [(1, 1, "assistant", nasty), (1, 0, "user", nasty), (2, None, None, None), (2, 0, "a|b\\p\n", "x"), (2, 0, "a|b\\p\n", "x")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(got[1].text) == [("user", nasty), ("assistant", nasty)]
    assert [chat.unescape(got[1].text[s.start : s.end]) for s in got[1].learnt] == [nasty]
    assert chat.read_turns(got[2].text) == [("", ""), ("a|b\\p\n", "x"), ("a|b\\p\n", "x")]


def test_templates_fold_constants_and_stay_in_the_sandbox():
    run = chat.compile_template("{% if 1 == 2 %}no{% elif not x %}{{ 'a' + 'b' }}{% else %}{{ x | trim }}{% endif %}")
    assert run({"x": ""})[0] == "ab" and run({"x": " y "})[0] == "y"
    for bad in ("{{ open('f') }}", "{{ [1] }}", "{% for x in y %}", "{% include z %}", "{{ 1 + }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def _edited_copies(rng: np.random.Generator) -> list[tuple[int, str | None]]:
    """Texts with groups of copies that have up to nine words changed, and odd rows."""
    out, vocabulary = [], [f"w{i}" for i in range(3000)]
    for _ in range(25):
        base = rng.choice(vocabulary, int(rng.integers(6, 150)))
        for _ in range(int(rng.integers(1, 14))):
            words = base.copy()
            words[rng.integers(0, len(words), int(rng.integers(0, 10)))] = "new"
            out.append((len(out), " ".join(words)))
    return out + [(1000, None), (1001, ""), (1002, " \n"), (1003, "two Words"), (1004, "two words"), (1005, "long " * 30_000)]


def test_near_duplicate_groups_equal_brute_force(spark):
    docs = _edited_copies(np.random.default_rng(8))
    sets = {i: _shingles(text) for i, text in docs}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_among_thousands_of_pages_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(150))
    pages = []
    for i in range(2000):
        own = [f"p{i}w{k}" for k in range(54)]
        pages += [(2 * i, " ".join([template, *own])), (2 * i + 1, " ".join([template, *own[:27], *(f"q{i}w{k}" for k in range(27))]))]
    a, b, other = (_shingles(pages[i][1]) for i in (0, 1, 2))
    assert 0.75 < len(a & b) / len(a | b) < 0.77 and len(a & other) / len(a | other) < 0.6
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(4000)}


def test_neighbours_in_large_groups_are_few_and_small_groups_are_compared_once(spark):
    """80 rows share every third band: twelve large buckets. Three more rows share them all."""
    random = np.random.default_rng(5)
    sketches = random.integers(0, 1 << 16, (83, near_duplicates.BANDS, near_duplicates.BAND_REGISTERS)).astype("<u2")
    sketches[:80, ::3] = sketches[0, ::3]
    sketches[80:] = sketches[80]
    rows = [(i, i, bytearray(sketch.tobytes())) for i, sketch in enumerate(sketches)]
    nodes = spark.createDataFrame(rows, "node long, component long, registers binary")
    first, second = ([tuple(pair) for pair in near_duplicates._neighbour_meetings(nodes, turn).collect()] for turn in (1, 2))
    small = {(80, 81), (80, 82), (81, 82)}
    assert small <= set(first) and small.isdisjoint(second)
    per_row = near_duplicates.NEIGHBOURS * near_duplicates.BANDS // 3 // near_duplicates.BAND_STEP
    assert 80 < len(first) - len(small) <= 80 * per_row and 80 < len(second) <= 80 * per_row


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(9)
    a, b = rng.integers(0, 1 << 63, (2, 400), dtype=np.uint64)
    b[:300] = a[:300]
    one, two, union = (near_duplicates.registers(x, np.array([0, len(x)])) for x in (a, b, np.concatenate([a, b])))
    assert (np.maximum(one, two) == union).all()
    best, _ = near_duplicates.likely_similarity(one, two, np.array([400.0]), np.array([400.0]))
    assert abs(best[0] - 0.6) < 0.15


def test_no_near_duplicates_in_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choice(vocabulary, int(rng.integers(1, 60))))) for i in range(30)] + [(90, None), (91, ""), (92, "W1 w2 w3")]
    docs = []
    for i in range(60):
        words = (items[i % 30][1]).upper().split()
        for at in rng.integers(0, len(words), i % 4):
            words[at] = "changed"
        docs.append((i, " ".join([*rng.choice(vocabulary, 300), *words, *rng.choice(vocabulary, 300)]), "x"))
    docs += [(100, None, "x"), (101, "", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for item_id, text in items:
        width = min(len((text or "").split()), 5)
        own = {tuple(x) for x in zip(*((text or "").lower().split()[k:] for k in range(width)))}
        for doc_id, body, _ in docs:
            words = (body or "").lower().split()
            if own and 4 * len(own & set(zip(*(words[k:] for k in range(width))))) >= 3 * len(own):
                want.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contamination(table, benchmark).collect()} == want
    kept = decontamination.drop_contaminated(table, benchmark)
    assert {r.doc_id for r in kept.select(F.col("doc_id")).collect()} == {d for d, _, _ in docs} - {d for d, _ in want}


def test_archives_are_read_in_tasks_sized_by_bytes(spark, monkeypatch):
    rows = spark.createDataFrame([(k, None, f"page {k}") for k in range(40)], "page_id long, url string, html string")
    index = archive.write_archives(rows)
    assert archive._read_tasks(index) == 1 and archive._read_tasks(index.limit(0)) == 1
    monkeypatch.setattr(archive, "LEAST_TASK_BYTES", 1000)
    read = archive.read_records(index)
    assert read.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
    assert {r.page_id: r.payload for r in read.collect()} == {k: f"page {k}" for k in range(40)}
