"""Whole-array text work on Arrow batches: bytes, words and word shingles without a loop per character.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20_240_701)
#: A random odd number per byte, the same one for upper and lower case.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (first row, offsets from 0, UTF-8 bytes).

    A run holds at most ``max_bytes``, or one longer text. NULL reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, ends[first : last + 1] - ends[first], data[ends[first] : ends[last]]
        first = last


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; grown to the longest block seen."""
    known = _powers.get(str(base))
    if known is None or len(known) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and each text's first word: text i has words bounds[i]:bounds[i + 1]."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    cut = offsets[(offsets > 0) & (offsets < n)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    summed = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, n)[:n], out=summed[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    hashes = mix((summed[ends] - summed[starts]) * _power(inverse, n)[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, repeats included, and each text's first.

    With ``short``, a text of fewer words gives its whole word sequence as one
    shingle. A text without words gives none.
    """
    counts = np.diff(bounds)
    made = np.maximum(counts - size + 1, 0)
    few = (counts > 0) & (counts < size) if short else np.zeros(len(counts), bool)
    out_bounds = np.concatenate([[0], np.cumsum(made + few)])
    out = np.zeros(out_bounds[-1], np.uint64)
    if len(words) >= size:
        runs = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            runs += words[k : len(words) - size + 1 + k] * _PLACE[k]
        at = np.repeat(bounds[:-1] - out_bounds[:-1], made + few) + np.arange(len(out))
        whole = np.repeat(~few, made + few)
        out[whole] = mix(runs[at[whole]] + np.uint64(size))
    for i in np.flatnonzero(few):
        own = words[bounds[i] : bounds[i + 1]]
        out[out_bounds[i]] = mix(np.array([np.sum(own * _PLACE[: len(own)]) + np.uint64(len(own))], np.uint64))[0]
    return out, out_bounds
