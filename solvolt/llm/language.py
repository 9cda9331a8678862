"""Language of whole texts: averaged hashed subword embeddings under a linear softmax.

A text is the average of one small vector per run of two to four bytes (hashed
into a fixed number of buckets); a softmax layer reads the language from it.
Both are trained together by stochastic gradient descent. As the layer is
linear, each bucket's vector folds into one score per language after training,
and a text is scored by adding up look-ups. A temperature, fitted on texts kept
out of the training, calibrates the probability, and the same texts set the
confidence below which a prediction counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.llm.storage import bounded_sample
from solvolt.llm.textblocks import text_blocks

#: Documents to learn from at most.
SAMPLE_DOCUMENTS = 4000
BUCKET_BITS = 15
DIMENSIONS = 16
SIZES = (2, 3, 4)
#: Share of right predictions on unseen texts that the confidence limit may reject.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(0x09, 0x0E)]] = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """A score per bucket and language, the softmax bias and temperature, and the lowest accepted confidence."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword size, the bucket of the subword that begins at each byte."""
    low = _LOWER[data]
    packed = low
    for size in range(2, max(SIZES) + 1):
        packed = packed[:-1] << np.uint32(8) | low[size - 1 :]
        if size in SIZES:
            yield ((packed + np.uint32(size)) * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares."""
    found = list(_buckets(np.frombuffer(text.encode(), np.uint8)))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=1 << BUCKET_BITS) if found else np.zeros(1)
    used = np.flatnonzero(counts)
    return used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(sample: pd.DataFrame, epochs: int = 8, rate: float = 20.0, seed: int = 11) -> LanguageModel:
    """Train on rows of (text, lang); every fifth text is kept out, to calibrate on."""
    sample = sample.dropna(subset=["text", "lang"])
    sample = sample[sample["text"].str.len() > 1].reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    y = np.searchsorted(languages, sample["lang"])
    features = [_features(text) for text in sample["text"]]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    kept_out = np.arange(len(sample)) % 5 == 4
    train = np.flatnonzero(~kept_out)
    batches = max(1, len(train) // 8)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), batches):
            means = np.stack([share @ vectors[used] for used, share in (features[i] for i in batch)])
            wrong = _softmax(means @ layer + bias)
            wrong[np.arange(len(batch)), y[batch]] -= 1
            wrong /= len(batch)
            back = wrong @ layer.T
            layer -= step * 0.05 * means.T @ wrong
            bias -= step * 0.01 * wrong.sum(axis=0)
            for i, pull in zip(batch, back, strict=True):
                used, share = features[i]
                vectors[used] -= step * share[:, None] * pull
    table = vectors @ layer
    check = np.flatnonzero(kept_out) if kept_out.any() else train
    logits = np.stack([share @ table[used] for used, share in (features[i] for i in check)]) + bias
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).mean() for t in heats]
    heat = float(heats[int(np.argmin(loss))])
    sure = _softmax(logits / heat)
    right = sure.argmax(axis=1) == y[check]
    least = float(np.quantile(sure.max(axis=1)[right], REJECTED_SHARE)) if right.any() else 0.0
    return LanguageModel(languages, table.astype(np.float32), bias, heat, least)


def probabilities(offsets: np.ndarray, data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Calibrated probability of each language for each text of a block."""
    totals = np.zeros((len(offsets) - 1, len(model.languages)))
    columns = [np.ascontiguousarray(model.table[:, k]) for k in range(len(model.languages))]
    counts = np.zeros(len(offsets) - 1)
    for size, found in zip(SIZES, _buckets(data), strict=False):
        low = np.minimum(offsets[:-1], len(found))
        high = np.maximum(np.minimum(offsets[1:] - size + 1, len(found)), low)
        counts += high - low
        for k, column in enumerate(columns):
            summed = np.concatenate([[0.0], np.cumsum(column.take(found), dtype=np.float64)])
            totals[:, k] += summed[high] - summed[low]
    return _softmax((totals / np.maximum(counts, 1)[:, None] + model.bias) / model.temperature)


def detect_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text
    is NULL or has no letter, or where the model learned nothing. ``accepted`` is
    false for those and for predictions below the calibrated confidence. Only
    the text counts; repeated rows are predicted each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for first, offsets, data in text_blocks(batch.column(1)) if model.languages else ():
                p = probabilities(offsets, data, model)
                best[first : first + len(p)], score[first : first + len(p)] = p.argmax(axis=1), p.max(axis=1)
            written = batch.column(2).to_numpy(zero_copy_only=False)
            best, score = np.where(written, best, len(model.languages)), np.where(written, score, 0.0)
            accepted = (score >= model.least_confidence) & (best < len(model.languages))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = fit(bounded_sample(known, "doc_id", SAMPLE_DOCUMENTS).select("text", "lang").toPandas())
    return detect_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
