"""Running sum clamped to an interval at every step, vectorized with NumPy.

``x[j] = min(hi, max(lo, x[j-1] + d[j]))`` differs from clamping a plain running
sum once steps can be negative. The path splits into stretches: free (between
the bounds), pressed against ``hi`` or pressed against ``lo``. While pressed
against one bound the path is that bound reflected by the running extreme of
the prefix sums (Lindley's recursion), so each stretch is a few array
operations; a new stretch starts only when the path crosses from one bound to
the other, which happens a handful of times per charging session.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Ship this small module by value to Python workers, so executors need no
# installed copy of the package to run the grouped pandas function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FREE, _AT_HI, _AT_LO = 0, 1, 2


def clamped_path(start: float, deltas: np.ndarray, lo: float = 0.0, hi: float = 1.0) -> np.ndarray:
    """Values after each step of the clamped running sum starting from ``start``."""
    d = np.asarray(deltas, dtype=float)
    n = d.size
    out = np.empty(n)
    prefix = np.cumsum(d)
    s, mode, base = 0, _FREE, float(start)
    while s < n:
        seg = prefix[s:] - (prefix[s - 1] if s > 0 else 0.0)
        if mode == _FREE:
            y = base + seg
            crossing = np.flatnonzero((y > hi) | (y < lo))
        elif mode == _AT_HI:
            y = hi + seg - np.maximum.accumulate(np.maximum(seg, 0.0))
            crossing = np.flatnonzero(y < lo)
        else:
            y = lo + seg - np.minimum.accumulate(np.minimum(seg, 0.0))
            crossing = np.flatnonzero(y > hi)
        if crossing.size == 0:
            out[s:] = y
            break
        k = int(crossing[0])
        out[s : s + k] = y[:k]
        bound = hi if y[k] > hi else lo
        out[s + k] = bound
        base, mode = bound, (_AT_HI if bound == hi else _AT_LO)
        s += k + 1
    return out


def clamp_of(deltas: np.ndarray) -> tuple[float, float, float]:
    """All ``deltas`` (at least one) as one clamped step: x -> min(high, max(low, x + shift)).

    Clamped steps compose into a clamp of the same form, with ``shift`` the sum
    of the steps, and ``low`` and ``high`` what they make of the two bounds.
    """
    rest = deltas[1:]
    low, high = (float(clamped_path(bound, rest)[-1]) if rest.size else bound for bound in (0.0, 1.0))
    return float(deltas.sum()), low, high
