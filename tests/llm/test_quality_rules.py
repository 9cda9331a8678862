"""Text counts and verdicts against plain Python. All texts are made up."""

from __future__ import annotations

import re

import numpy as np

from solvolt.llm import quality_rules as rules


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_python(spark):
    rng = np.random.default_rng(3)
    pool = ["a", "b", "c", "#x", "é<>", " ", "wörter", "...", "😀"]
    breaks = [" ", " ", "  ", "\n", "\r\n", "\t", "\x0b"]
    texts = ["".join(w + b for w, b in zip(rng.choice(pool, n), rng.choice(breaks, n), strict=True)) for n in rng.integers(1, 80, 60)]
    texts += [None, "", " \n\t", "one", "a b", "a b c a b c", "a a a a", "x\n\nx\n x\nx", "w " * 3000]
    rows = [(i, text, i) for i, text in enumerate(texts)]
    got = rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), rules.BASE_RULES).collect()
    for r in got:
        want = counts(texts[r.doc_id]) if r.doc_id < len(texts) - 1 else (3000, 3000, 0, 0, 3000)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.kept == (want[0] >= 50 and want[4] * 100 <= 50 * want[0]) == (not r.failed)
    assert len(got) == len(texts)


def test_each_rule_names_its_failure(spark):
    prose = " ".join(f"the word{i} of" for i in range(40))
    texts = {
        "few words": "of " + prose[:60],
        "word length": " ".join(["the", *(f"{i}{'x' * 30}" for i in range(60))]),
        "symbols": prose + " #" * 30,
        "stop words": " ".join(f"name{i}" for i in range(200)),
        "bullet lines": "\n".join(f"- the word{i} of" for i in range(40)),
        "cut lines": "\n".join(f"the word{i} of..." for i in range(40)),
        None: prose,
    }
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts.values())], "doc_id long, text string")
    got = {r.doc_id: r.failed for r in rules.apply_rules(table, rules.BASE_RULES + rules.PROSE_RULES).collect()}
    for i, name in enumerate(texts):
        assert (name in got[i]) if name else got[i] == [], (name, got[i])
    lined = spark.createDataFrame([(0, "the end of it\n" * 20 + prose)], "doc_id long, text string")
    assert "repeated lines" in rules.apply_rules(lined, rules.PROSE_RULES).first().failed
