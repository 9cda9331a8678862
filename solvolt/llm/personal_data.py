"""Personal data in whole texts: fixed patterns, extended by a skip-chain conditional random field.

E-mail addresses, IP addresses, card and phone numbers that match a fixed
pattern and its check are certain. Other number-like tokens are uncertain: a
phone number written without its plus sign, a card number with an odd
separator. A conditional random field labels them per document. Neighbouring
tokens share a potential, and so do distant tokens that repeat the same digits
or end alike. Loopy message passing lets what is certain in one place decide
the same number elsewhere in the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.llm.storage import bounded_sample

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Documents from which the potentials are estimated at most.
SAMPLE_DOCUMENTS = 4000
#: Neighbouring tokens within this many characters share a potential.
NEAR = 80
#: Digits at the end that make two numbers similar.
TAIL = 7
ROUNDS = 30
LEAST_BELIEF = 0.9

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .-]{5,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """(start, kind, end) of every match that passes its check, by start, then kind."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for numbers in _NUMBERS.finditer(text):
        for m in _IP.finditer(text, *numbers.span()):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, *numbers.span()):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def uncertain_spans(text: str, certain: list[Span]) -> list[tuple[int, int]]:
    """Numbers of at least seven digits that no certain span touches."""
    found, k = [], 0
    certain = sorted((start, end) for start, _, end in certain)
    for m in _NUMBERS.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(" .-"))
        while k < len(certain) and certain[k][1] <= start:
            k += 1
        if (k == len(certain) or certain[k][0] >= end) and sum(c.isdecimal() for c in m[0]) >= TAIL:
            found.append((start, end))
    return found


def _shape(token: str) -> str:
    """What the unary potentials see: digit count and separators, not the plus sign that makes a phone certain."""
    digits = sum(c.isdecimal() for c in token)
    return f"{min(digits, 20)}{'.' * ('.' in token)}{'-' * ('-' in token)}{' ' * (' ' in token)}{'@' * ('@' in token)}"


@dataclass(frozen=True)
class Potentials:
    """Log potentials: per token shape and label, for near neighbours, and for repeated or similar tokens."""

    shape: dict[str, np.ndarray]
    unseen: np.ndarray
    near: np.ndarray
    same: float


def fit(texts: list[str]) -> Potentials:
    """Estimate each group of potentials by its own smoothed counts, over texts labelled by the fixed patterns."""
    shapes: dict[str, np.ndarray] = {}
    near = np.ones((OTHER + 1, OTHER + 1))
    agree = Counter()
    for text in texts:
        certain = certain_spans(text)
        nodes = sorted([*certain, *((start, OTHER, end) for start, end in uncertain_spans(text, certain))])
        seen: dict[str, int] = {}
        for i, (start, kind, end) in enumerate(nodes):
            token = text[start:end]
            shapes.setdefault(_shape(token), np.full(OTHER + 1, 0.5))[kind] += 1
            if i and start - nodes[i - 1][2] <= NEAR:
                near[nodes[i - 1][1], kind] += 1
            if kind != OTHER:
                agree[seen.setdefault(token, kind) == kind] += 1
    share = near.sum(axis=1, keepdims=True) @ near.sum(axis=0, keepdims=True) / near.sum()
    return Potentials({k: np.log(v / v.sum()) for k, v in shapes.items()}, np.log(np.array([0.01] * OTHER + [0.96])), np.log(near / share), float(np.log((agree[True] + 1) / (agree[False] + 1)) + 1))


def beliefs(unary: np.ndarray, edges: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Label probabilities by damped loopy sum-product; ``edges`` (i, j) with a log factor over (label i, label j)."""
    if not len(edges):
        p = np.exp(unary - unary.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    factor = np.exp(np.concatenate([factors, factors.transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    for _ in range(ROUNDS):
        total = unary.copy()
        np.add.at(total, target, messages)
        sent = total[source] - messages[back]
        sent = np.log(np.einsum("ei,eij->ej", np.exp(sent - sent.max(axis=1, keepdims=True)), factor) + 1e-30)
        new = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        moved = np.abs(new - messages).max()
        messages = new
        if moved < 1e-4:
            break
    total = unary.copy()
    np.add.at(total, target, messages)
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _keys(token: str) -> set[str]:
    """What repeats of a token and similar tokens have in common with it."""
    digits = "".join(c for c in token if c.isdecimal())
    return {token, digits[-TAIL:]} if len(digits) >= TAIL else {token}


def inferred_spans(text: str, certain: list[Span], potentials: Potentials) -> list[Span]:
    """Uncertain numbers that the field labels as personal data.

    Each is linked to its last repeat or similar token, and to a certain one
    wherever that stands: along a chain of repeats, certainty would fade.
    """
    open_spans = uncertain_spans(text, certain)
    if not open_spans:
        return []
    nodes = sorted([*certain, *((start, OTHER, end) for start, end in open_spans)])
    is_open = set(open_spans)
    # No number of repeats can change the label of a certain token.
    unary = np.full((len(nodes), OTHER + 1), -np.inf)
    same = potentials.same * np.eye(OTHER + 1)
    keys = [_keys(text[start:end]) for start, _, end in nodes]
    last: dict[str, int] = {}
    # The first certain token of each key at the start, then the last one passed.
    sure = {key: i for i in reversed(range(len(nodes))) if nodes[i][1] != OTHER for key in keys[i]}
    links: dict[tuple[int, int], dict[str, np.ndarray]] = defaultdict(dict)
    for i, (start, kind, end) in enumerate(nodes):
        token = text[start:end]
        if (start, end) in is_open:
            unary[i] = potentials.shape.get(_shape(token), potentials.unseen)
        else:
            unary[i, kind] = 0.0
        if i and start - nodes[i - 1][2] <= NEAR:
            links[i - 1, i]["near"] = potentials.near
        for key in keys[i]:
            if key in last:
                links[last[key], i][key] = same
            if kind != OTHER:
                sure[key] = i
            elif key in sure:
                links[min(sure[key], i), max(sure[key], i)][key] = same
            last[key] = i
    # One edge per pair: between parallel edges, messages would count twice.
    factors = [sum(found.values()) for found in links.values()]
    p = beliefs(unary, np.array(list(links), int).reshape(-1, 2), np.array(factors).reshape(-1, OTHER + 1, OTHER + 1))
    best = p.argmax(axis=1)
    return [(start, int(best[i]), end) for i, (start, _, end) in enumerate(nodes) if (start, end) in is_open and best[i] != OTHER and p[i, best[i]] >= LEAST_BELIEF]


def find_personal_data(documents: DataFrame, potentials: Potentials) -> DataFrame:
    """(doc_id, spans) for every row: an array of (start, end, kind, certain), by start, then kind.

    Places count code points, ends exclusive. NULL reads as an empty text and
    gives no spans. Repeated rows are searched each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(potentials)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("certain", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                certain = certain_spans(text)
                added = inferred_spans(text, certain, shared.value)
                merged = sorted([(s, k, e, True) for s, k, e in certain] + [(s, k, e, False) for s, k, e in added])
                rows.append([{"start": s, "end": e, "kind": KINDS[k], "certain": c} for s, k, e, c in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string, certain: boolean>>")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans as text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sample = bounded_sample(documents.where("text IS NOT NULL"), "doc_id", SAMPLE_DOCUMENTS).toPandas()
    found = find_personal_data(documents, fit(list(sample["text"])))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
