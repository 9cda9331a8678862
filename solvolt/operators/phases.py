"""Charging phases of consecutive samples, as array operations that continue where earlier samples ended."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from solvolt.functions import battery as bat

# Ship this module and the controller constants by value to Python workers, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(bat)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_after(start: int, condition: np.ndarray) -> int:
    """Position of the first true element after ``start``; the length when there is none."""
    hits = np.flatnonzero(condition[start + 1 :])
    return start + 1 + int(hits[0]) if hits.size else condition.size


def full_conditions(block: dict[str, np.ndarray], target: float) -> tuple[np.ndarray, np.ndarray]:
    """Where a session is full at once, and where it is full if it charges at constant voltage."""
    est = block["estimated_soc"]
    hard_stop = (est >= target) & (target >= bat.HARD_STOP_TARGET)
    tapered = (block["current_a"] < bat.TERMINATION_CURRENT_A * 3) & (
        (est >= bat.FULL_SOC_FRACTION * target) | (block["soc"] >= target)
    )
    return hard_stop, tapered


def phase_codes(block: dict[str, np.ndarray], reached: int | None, elapsed: float, settings: dict) -> tuple[np.ndarray, float]:
    """Each sample's phase as its place in ``PHASE_ORDER``, and the seconds spent in transition so far.

    Phases only move forward, so each begins at the first sample after the
    previous one's beginning that meets its condition. ``reached`` is the phase
    at the end of the session's previous block; what it has begun lies at -1.
    """
    n = block["seq"].size
    begun = bat.PHASE_ORDER.index(bat.IDLE) if reached is None else reached
    hard_stop, tapered = full_conditions(block, settings["target_soc"])
    nearly_full = (block["estimated_soc"] >= bat.CV_ENTRY_SOC) & (block["voltage_v"] >= bat.CV_SETPOINT_V - bat.CV_DEADBAND_V)
    active = -1 if begun >= 1 else first_after(-1, block["seq"] >= settings["start_seq"])
    transition = -1 if begun >= 2 else first_after(active, nearly_full)
    steps = np.where(np.arange(n) > transition, np.nan_to_num(block["dt"]), 0.0)
    waited = np.cumsum(np.concatenate([[elapsed if begun == 2 else 0.0], steps]))[1:]
    constant_voltage = -1 if begun >= 3 else first_after(transition, waited >= bat.TRANSITION_S)
    full = -1 if begun >= 4 else min(first_after(active, hard_stop), first_after(constant_voltage, tapered))
    codes = np.searchsorted(np.maximum.accumulate([active, transition, constant_voltage]), np.arange(n), side="right")
    codes[max(full, 0) :] = bat.PHASE_ORDER.index(bat.FULL)
    return codes, float(waited[-1])
