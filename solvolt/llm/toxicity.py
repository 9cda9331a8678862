"""Toxicity scores from a support vector machine with a gap-tolerant subsequence string kernel.

Two words are alike as far as they share subsequences of four characters. Each
character skipped in between halves a subsequence's weight, so an insult with
dropped, inserted or replaced characters stays close to the plain one. A word
is compared with a fixed set of landmark words (the Nyström method); the
machine is linear in those comparisons. As every comparison is a sum over
shared subsequences, the trained machine folds into one weight per subsequence,
and whole texts are scored by table look-ups. A text's score is that of its
worst word, calibrated to a probability.

Only texts are labelled, not words. The machine therefore learns in rounds: in
each toxic text, the words that it finds worst stand for the text's label, and
in each clean text, its worst words show what is not toxic. The first round
starts from the subsequences that toxic texts hold more often than clean ones.
No language needs a list or a label of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.llm.storage import bounded_sample
from solvolt.llm.textblocks import text_blocks

#: Documents of each label to learn from at most.
SAMPLE_PER_LABEL = 2500
#: At most this much of a text is learnt from; scoring always takes whole texts.
SAMPLE_TEXT_CHARS = 20_000
LANDMARKS = 500
ROUNDS = 3
#: Words of a text that stand for its label in one round, at most.
WITNESSES = 3
#: Words of clean texts to learn from in one round, at most.
CLEAN_WORDS = 8000
#: One text in so many is kept aside to calibrate the scores.
CALIBRATION = 4
FEW_TEXTS = 100
#: Texts that score this much count as toxic.
TOXIC_FROM = 0.3
GAP_WEIGHT = 0.5
LENGTH = 4
SPAN = 6
#: Places of a subsequence's characters after its first, with its weight.
PATTERNS = [(places, GAP_WEIGHT ** (places[-1] - LENGTH + 1)) for places in combinations(range(1, SPAN), LENGTH - 1)]

#: 0 white space and word bounds, 1-26 letters, 27 digits, 29-31 bytes of other characters; PUNCTUATION is passed over.
PUNCTUATION = 28
SYMBOL = np.full(256, PUNCTUATION, np.int32)
SYMBOL[[0x20, *range(0x09, 0x0E)]] = 0
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[48:58] = 27
SYMBOL[128:] = 29 + np.arange(128) % 3


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, the word bias, and the calibration of a text's worst words."""

    weights: np.ndarray
    bias: float
    slope: np.ndarray
    intercept: float


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Root of a word's likeness to itself, by its length with both bounds, all subsequences distinct."""
    lengths = np.maximum(lengths, SPAN)
    return np.sqrt(sum(weight**2 * (lengths - places[-1]) for places, weight in PATTERNS))


def _padded(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a block with white space between texts, and where each text begins."""
    symbols = SYMBOL[data]
    kept = np.concatenate([[0], np.cumsum(symbols != PUNCTUATION)])[offsets]
    symbols = symbols[symbols != PUNCTUATION]
    starts = kept[:-1] + SPAN * np.arange(1, len(offsets))
    out = np.zeros(len(symbols) + SPAN * len(offsets), np.int32)
    for at, low, high in zip(starts, kept[:-1], kept[1:], strict=True):
        out[at : at + high - low] = symbols[low:high]
    return out, starts


def _word_scores(offsets: np.ndarray, data: np.ndarray, model: ToxicityModel, patterns: list = PATTERNS) -> tuple[np.ndarray, ...]:
    """Symbols of a block, and for each word its first and last place, its text, and its score."""
    symbols, starts = _padded(offsets, data)
    n = len(symbols) - SPAN
    shifted = [symbols << 5 * (LENGTH - 1 - k) for k in range(LENGTH)]
    found = np.zeros(n, np.float32)
    for places, weight in patterns:
        at = shifted[0][:n] | shifted[1][places[0] : places[0] + n]
        at |= shifted[2][places[1] : places[1] + n]
        at |= shifted[3][places[2] : places[2] + n]
        found += np.float32(weight) * model.weights.take(at)
    summed = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
    inside = np.concatenate([[False], symbols[:n] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    scores = (summed[last] - summed[first - 1]) / _norms(last - first + 2) + model.bias
    return symbols, first, last, np.searchsorted(starts, first, "right") - 1, scores


def worst_words(offsets: np.ndarray, data: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Two scores per text of a block: its worst word's, and the mean of its ``WITNESSES`` worst ones'.

    Missing words count as -1. The second tells texts that insult again and
    again from those with one odd word.
    """
    _, _, _, text, scores = _word_scores(offsets, data, model)
    order = np.lexsort((-scores, text))
    rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    worst = np.full((len(offsets) - 1, WITNESSES), -1.0)
    top = rank < WITNESSES
    worst[text[order][top], rank[top]] = np.maximum(scores[order][top], -1.0)
    return np.stack([worst[:, 0], worst.mean(1)], 1)


def _subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, weight) for each subsequence of each word, scaled to a likeness of 1 to itself.

    Words are given as symbols, with both bounds.
    """
    lengths = np.array([len(word) for word in words])
    symbols = np.frombuffer(b"".join(word + bytes(SPAN) for word in words), np.uint8).astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(lengths + SPAN)])[:-1]
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(word)) + SPAN * word
    left = np.repeat(starts + lengths, lengths) - place
    rows, columns, values = [], [], []
    for places, weight in PATTERNS:
        whole = left > places[-1]
        at = place[whole]
        rows.append(word[whole])
        columns.append(symbols[at] << 15 | symbols[at + places[0]] << 10 | symbols[at + places[1]] << 5 | symbols[at + places[2]])
        values.append(weight / _norms(lengths)[word[whole]])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def _likeness(words: list[bytes], landmarks: list[bytes], block: int = 250) -> np.ndarray:
    """Kernel values of words against landmarks, in blocks of both."""
    out = np.zeros((len(words), len(landmarks)))
    for j in range(0, len(landmarks), block):
        rows, columns, values = _subsequences(landmarks[j : j + block])
        known, place = np.unique(columns, return_inverse=True)
        basis = np.zeros((len(known), len(landmarks[j : j + block])), np.float32)
        np.add.at(basis, (place, rows), values)
        for k in range(0, len(words), block):
            rows, columns, values = _subsequences(words[k : k + block])
            place = np.minimum(np.searchsorted(known, columns), len(known) - 1)
            hit = known[place] == columns
            dense = np.zeros((len(words[k : k + block]), len(known)), np.float32)
            np.add.at(dense, (rows[hit], place[hit]), values[hit])
            out[k : k + block, j : j + block] = dense @ basis
    return out


def _spread(words: list[bytes], count: int) -> list[bytes]:
    """``count`` words that differ as much as they can: each is the one least like those before (pivoted Cholesky)."""
    words = words[: 6 * count]
    if len(words) <= count:
        return words
    kernel = _likeness(words, words)
    left, factors, chosen = kernel.diagonal().copy(), np.zeros((count, len(words))), []
    for k in range(count):
        pivot = int(left.argmax())
        if left[pivot] < 1e-6:
            break
        factors[k] = (kernel[pivot] - factors[:k, pivot] @ factors[:k]) / np.sqrt(left[pivot])
        left = np.maximum(left - factors[k] ** 2, 0)
        left[pivot] = 0
        chosen.append(words[pivot])
    return chosen


def _train_machine(features: np.ndarray, toxic: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Squared-hinge linear machine by Newton steps; both classes weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * cost * 100
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        weighted = x[active] * share[active, None]
        new = np.linalg.solve(ridge + weighted.T @ x[active], weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def _calibrate(scores: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[np.ndarray, float]:
    """Logistic curve over the scores of :func:`worst_words`, with smoothed targets, for the real share of toxic texts."""
    up, down = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (up + 1) / (up + 2), 1 / (down + 2))
    weight = np.where(toxic, toxic_share / max(up, 1), (1 - toxic_share) / max(down, 1)) * len(scores)
    x = np.hstack([scores, np.ones((len(scores), 1))])
    w = np.zeros(x.shape[1])
    ridge = 1e-2 * np.eye(len(w))
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - target)) + ridge @ w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1], float(w[-1])


def _first_weights(blocks: list[tuple], toxic: np.ndarray) -> np.ndarray:
    """Per subsequence without gaps: how much more often toxic texts hold it than clean ones, in standard errors."""
    held = np.zeros((2, 1 << 5 * LENGTH), np.float32)
    counts = (~toxic).sum(), toxic.sum()
    for low, offsets, data in blocks:
        symbols, starts = _padded(offsets, data)
        codes = symbols[:-3] << 15 | symbols[1:-2] << 10 | symbols[2:-1] << 5 | symbols[3:]
        for i, own in enumerate(np.split(codes, starts[1:])):
            held[int(toxic[low + i]), np.unique(own)] += 1
    clean, bad = ((own + np.float32(0.5)) / np.float32(n + 1) for own, n in zip(held, counts, strict=True))
    return (bad - clean) / np.sqrt(clean * (1 - clean) / np.float32(counts[0]) + bad * (1 - bad) / np.float32(counts[1]))


def _witnesses(blocks: list[tuple], toxic: np.ndarray, model: ToxicityModel, patterns: list, rng: np.random.Generator) -> tuple[list[bytes], list[bytes]]:
    """The worst words of toxic texts, and the worst and some other words of clean ones, each once."""
    found: tuple[dict, dict] = ({}, {})
    for low, offsets, data in blocks:
        symbols, first, last, text, scores = _word_scores(offsets, data, model, patterns)
        order = np.lexsort((-scores, text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        label = toxic[low + text[order]]
        # One word always stands for a toxic text, others only if they seem toxic themselves.
        use = np.where(label, (rank == 0) | (rank < WITNESSES) & (scores[order] > 0), (rank < WITNESSES) | (rng.random(len(order)) < 0.01))
        for i, bad in zip(order[use], label[use], strict=True):
            word = bytes(symbols[first[i] - 1 : last[i] + 1].astype(np.uint8))
            found[int(bad)][word] = found[int(bad)].get(word, 0) + 1
    good, bad = found
    return [w for w, n in sorted(bad.items(), key=lambda x: (-x[1], x[0])) if n > good.get(w, 0)], [w for w in good if good[w] >= bad.get(w, 0)]


def fit(sample: pd.DataFrame, toxic_share: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Train on rows of (text, toxic). Without both labels, the model gives every text ``toxic_share``."""
    sample = sample.dropna(subset=["text", "toxic"])
    toxic, rng = sample["toxic"].to_numpy() == 1, np.random.default_rng(seed)
    aside = np.zeros(len(toxic), bool)
    # With very few toxic texts, all texts teach and calibrate.
    if toxic.sum() >= FEW_TEXTS:
        for label in (True, False):
            aside[rng.permutation(np.flatnonzero(toxic == label))[::CALIBRATION]] = True
    model = ToxicityModel(np.zeros(1 << 5 * LENGTH, np.float32), 0.0, np.zeros(2), float(np.log(toxic_share / (1 - toxic_share))))
    if toxic[~aside].all() or not toxic[~aside].any():
        return model
    flat = model
    texts = pa.array(sample["text"], pa.string())
    blocks, own = list(text_blocks(texts.filter(pa.array(~aside)), 1 << 17)), toxic[~aside]
    model, patterns = ToxicityModel(_first_weights(blocks, own), 0.0, np.zeros(2), 0.0), PATTERNS[:1]
    for _ in range(ROUNDS):
        bad, good = _witnesses(blocks, own, model, patterns, rng)
        if not bad or not good:
            return flat
        good = [good[i] for i in rng.permutation(len(good))[:CLEAN_WORDS]]
        landmarks = [*_spread(bad, LANDMARKS // 2), *_spread(good, LANDMARKS // 2)]
        kernel = _likeness(landmarks, landmarks)
        values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
        use = values > 1e-6 * values.max()
        whiten = vectors[:, use] / np.sqrt(values[use])
        words = [*bad, *good]
        w, bias = _train_machine(_likeness(words, landmarks) @ whiten, np.arange(len(words)) < len(bad))
        rows, columns, parts = _subsequences(landmarks)
        table = np.bincount(columns, parts * (whiten @ w)[rows], 1 << 5 * LENGTH)
        model, patterns = ToxicityModel(table.astype(np.float32), bias, np.zeros(2), 0.0), PATTERNS
    if aside.any():
        texts, toxic = texts.filter(pa.array(aside)), toxic[aside]
    worst = np.concatenate([worst_words(offsets, data, model) for _, offsets, data in text_blocks(texts, 1 << 17)])
    return ToxicityModel(model.weights, model.bias, *_calibrate(worst, toxic, toxic_share))


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents: ``SAMPLE_PER_LABEL`` of each label at most.

    ``labels`` has (doc_id, toxic); rows with a NULL label or text teach nothing.
    """
    usable = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = min(max(counts.get(1, 0) / max(sum(counts.values()), 1), 0.01), 0.99)
    # The sampled labels are few whatever the corpus, so they can go to every task.
    picked = [bounded_sample(usable.where(F.col("toxic") == k), "doc_id", SAMPLE_PER_LABEL) for k in sorted(counts)]
    texts = documents.select("doc_id", F.left("text", F.lit(SAMPLE_TEXT_CHARS)).alias("text"))
    rows = [texts.join(F.broadcast(own), "doc_id").select("text", "toxic") for own in picked]

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted, so that the model doesn't depend on where the rows lay.
        sample = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *frames]).sort_values(["toxic", "text"], ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(fit(sample, share))]})

    # The sample is bounded, so one task can train on it and spare the driver's memory.
    trained = reduce(DataFrame.union, rows).repartition(1).mapInPandas(train, "model binary").first() if rows else None
    return pickle.loads(trained["model"]) if trained else fit(pd.DataFrame({"text": [], "toxic": []}), share)


def _scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    worst = np.concatenate([np.zeros((0, 2)), *(worst_words(offsets, data, model) for _, offsets, data in text_blocks(column))])
    return 1 / (1 + np.exp(-np.clip(worst @ model.slope + model.intercept, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, score, predicted) for every row: ``score`` 0 to 1, ``predicted`` 1 from ``threshold`` up.

    Only the text counts. NULL, empty and blank texts get the score of a text
    without any insult. Repeated rows are scored each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), shared.value) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(documents.where(~held_out), labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
