"""Toxicity, language and personal data: held-out accuracy, plain-pattern comparison, odd rows. All texts are made up."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from solvolt.llm import language, personal_data, toxicity

WORDS = "the quiet river runs past old stone houses while children read long books under green trees near town".split()
INSULTS = ["blockhead", "nitwit", "dunderpate"]


def _made_up(rng: np.random.Generator, n: int) -> pd.DataFrame:
    rows = []
    for i in range(n):
        words = list(rng.choice(WORDS, 30))
        if i % 3 == 0:
            words.insert(int(rng.integers(30)), INSULTS[i % 9 // 3])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return pd.DataFrame(rows, columns=["doc_id", "text", "toxic"])


def test_toxicity_finds_altered_insults_and_spares_clean_texts(spark):
    model = toxicity.fit(_made_up(np.random.default_rng(1), 300)[["text", "toxic"]])
    texts = ["a b.l.o.c.k.h.e.a.d here", "you nitxwit", "the old river near town", "", None, "x" * 50_000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert [got[i].predicted for i in range(6)] == [1, 1, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = toxicity.drop_toxic(rows, model)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_toxicity_held_out_accuracy():
    model = toxicity.fit(_made_up(np.random.default_rng(1), 300)[["text", "toxic"]])
    other = _made_up(np.random.default_rng(2), 200)
    assert ((toxicity._scores(pa.array(other["text"]), model) >= 0.3) == (other["toxic"] == 1)).mean() > 0.97


def plain_kernel(a: str, b: str) -> float:
    """Likeness of two words by all their subsequences of four characters, word bounds included, within six places."""

    def weights(word: str) -> dict:
        found = {}
        letters = f" {word} "
        for i in range(len(letters)):
            for more in combinations(range(i + 1, min(i + 6, len(letters))), 3):
                key = "".join(letters[k] for k in (i, *more))
                found[key] = found.get(key, 0) + 0.5 ** (more[-1] - i - 3)
        return found

    x, y = weights(a), weights(b)
    return sum(value * y.get(key, 0) for key, value in x.items())


def test_word_kernel_and_scores_equal_a_plain_computation():
    words = ["nitwit", "nitxwit", "dunderpate", "river", "netwits"]
    symbols = [bytes(toxicity.SYMBOL[np.frombuffer(f" {w} ".encode(), np.uint8)].astype(np.uint8)) for w in words]
    got = toxicity._likeness(symbols, symbols, block=2)
    norms = toxicity._norms(np.array([len(w) + 2 for w in words]))
    want = np.array([[plain_kernel(a, b) for b in words] for a in words]) / np.outer(norms, norms)
    assert np.allclose(got, want, atol=1e-6) and got[0, 1] > 3 * got[0, 3]
    # A machine with one landmark scores a word by its likeness to it.
    rows, columns, values = toxicity._subsequences(symbols[:1])
    model = toxicity.ToxicityModel(np.bincount(columns, values, 1 << 20).astype(np.float32), 0.0, np.zeros(2), 0.0)
    offsets, data = np.array([0, 16]), np.frombuffer(b"nitxwit xxxxxxxx", np.uint8)
    assert toxicity.worst_words(offsets, data, model)[0, 0] == pytest.approx(want[0, 1], abs=1e-5)


def test_toxicity_learns_insults_of_a_rare_language():
    """One text in twelve is in a second made-up language, whose insults share a stem only."""
    rng = np.random.default_rng(4)
    endings = ["ka", "lo", "mi", "ta", "ru", "ne"]
    rows = []
    for i in range(900):
        toxic, rare = i % 3 == 0, i % 12 < 1 or i % 12 == 1
        words = [f"{a}{b}" for a, b in zip(rng.choice(["sol", "bri", "fen"], 30), rng.choice(endings, 30), strict=True)] if rare else list(rng.choice(WORDS, 30))
        if toxic:
            words[5:8] = [f"gork{e}" for e in rng.choice(endings, 3)] if rare else rng.choice(INSULTS, 3)
        rows.append((" ".join(words), int(toxic), rare))
    frame = pd.DataFrame(rows, columns=["text", "toxic", "rare"])
    model = toxicity.fit(frame.iloc[:600][["text", "toxic"]])
    held = frame.iloc[600:]
    right = (toxicity._scores(pa.array(held["text"]), model) >= 0.3) == (held["toxic"] == 1)
    assert right[held["rare"].to_numpy()].mean() > 0.95 and right.mean() > 0.97


def test_toxicity_without_labels_gives_one_score(spark):
    documents = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.learn(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents, model).first().predicted == 0


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(3)
    pools = {"aa": ["tolo", "mira", "sano", "velo", "pura"], "bb": ["grsk", "wrzt", "sktr", "vlkn", "drzn"]}
    rows = [(" ".join(rng.choice(pool, 20)), lang) for lang, pool in pools.items() for _ in range(60)]
    model = language.fit(pd.DataFrame(rows, columns=["text", "lang"]))
    texts = ["mira velo tolo", "vlkn grsk drzn", None, "", "12 34 !", "sano pura " * 20_000]
    found = language.detect_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    got = [(r.lang_pred, r.accepted) for r in found.orderBy("doc_id").collect()]
    assert [lang for lang, _ in got] == ["aa", "bb", "und", "und", "und", "aa"]
    assert not any(accepted for lang, accepted in got if lang == "und")


def test_language_without_labels_is_undetermined(spark):
    model = language.fit(pd.DataFrame({"text": [], "lang": []}, dtype=object))
    assert language.detect_language(spark.createDataFrame([(1, "words")], "doc_id long, text string"), model).first().lang_pred == "und"


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[ -]", "", m[0])][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@pytest.mark.parametrize("seed", range(40))
def test_certain_spans_equal_plain_patterns(seed):
    rng = np.random.default_rng(seed)
    alphabet = list("0123456789" * 3 + "..  --@@++()ab%é\n")
    text = "".join(rng.choice(alphabet, 600)) + " x.y@mail.example.com 4111 1111-1111 1111 +1 (555) 010-9999 10.0.0.255"
    assert personal_data.certain_spans(text) == _plain_spans(text)


def test_a_certain_number_decides_its_repeats():
    shape = {"12  ": np.log([0.01, 0.01, 0.01, 0.45, 0.52])}
    potentials = personal_data.Potentials(shape, np.log(np.full(5, 0.2)), np.zeros((5, 5)), 6.0)
    text = "call +44 20 7946 0958 now. " + "words " * 40 + "or 44 20 7946 0958 later, not 99 10 1234 5678"
    certain = personal_data.certain_spans(text)
    added = personal_data.inferred_spans(text, certain, personal_data.Potentials({"12 ": shape["12  "]}, potentials.unseen, potentials.near, 6.0))
    assert [text[s:e] for s, _, e in added] == ["44 20 7946 0958"]


@pytest.mark.parametrize("repeats", [1, 2, 3, 8, 100])
@pytest.mark.parametrize("full_at", [0, 1])
def test_a_certain_number_decides_any_number_of_repeats(repeats, full_at):
    # The phone number is made up for the test.
    unseen = np.log([0.01, 0.01, 0.01, 0.01, 0.96])
    potentials = personal_data.Potentials({}, unseen, np.zeros((5, 5)), float(np.log(351) + 1))
    numbers = ["555-7713"] * repeats
    numbers.insert(full_at, "+1 (017) 555-7713")
    text = (" words" * 20 + " ").join([*numbers, "or 123-4567"])
    added = personal_data.inferred_spans(text, personal_data.certain_spans(text), potentials)
    assert [(text[s:e], kind) for s, kind, e in added] == [("555-7713", 3)] * repeats


def test_personal_data_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a@b.example"), (3, "a@b.example")], "doc_id long, text string")
    got = personal_data.find_personal_data(rows, personal_data.fit([])).collect()
    assert sorted((r.doc_id, len(r.spans)) for r in got) == [(1, 0), (2, 0), (3, 1), (3, 1)]
