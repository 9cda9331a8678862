"""State of charge and phase along charging sessions of any length, as a scan on two levels.

A session is cut into chunks of consecutive samples. What a chunk needs from the
ones before it fits in one row: the last sample's time and duty cycle, the charge
estimate and the phase. Sessions of one chunk start from nothing and run at once.
For longer ones, each chunk is first summed up as a function of its entering charge, then
of its entering phase; the summaries of a session are chained in order, one
short row per chunk, and then all chunks run on their own.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvolt.functions import battery as bat
from solvolt.operators.clamped import clamp_of, clamped_path
from solvolt.operators.phases import first_after, full_conditions, phase_codes
from solvolt.session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sample numbers per chunk: more than a charge of three hours has at two samples a second.
SPAN = 1 << 15
CHUNK = ["session_id", "chunk"]
SETTINGS = ["target_soc", "capacity_ah", "start_seq"]
MEASURED = ["seq", "time_s", "voltage_v", "current_a", "pwm", "soc"]
#: What a chunk starts with.
ENTRY = {"prev_time": "double", "prev_pwm": "double", "entry_soc": "double", "entry_phase": "int", "entry_elapsed": "double"}
ADDED = {"dt": "double", "estimated_soc": "double", "state": "string", "from_state": "string", "prev_pwm": "double"}
PHASE_SUMMARY = (
    "session_id long, chunk long, after_idle long, after_cc long, after_cv long, "
    "waited_idle double, waited_cc double, waited_cv double, stops boolean, last_tapered long, steps array<double>"
)

IDLE, CC, TRANSITION, CV, FULL = range(len(bat.PHASE_ORDER))


def chunk_of(seq: Column, span: int = SPAN) -> Column:
    return F.floor(seq / span)


def _chunk_edges(rows: DataFrame) -> DataFrame:
    """One row per chunk: the last time and duty cycle before it, and the session's first charge reading."""
    seen = F.when(F.col("ocv_soc").isNotNull(), F.col("seq"))
    edges = rows.groupBy(*CHUNK).agg(F.max_by(F.struct("time_s", "pwm"), "seq").alias("last"), F.min_by("ocv_soc", seen).alias("ocv"))
    session = Window.partitionBy("session_id")
    before, whole = F.lag("last").over(session.orderBy("chunk")), session.orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return edges.select(
        *CHUNK,
        before["time_s"].alias("prev_time"),
        before["pwm"].alias("prev_pwm"),
        F.coalesce(F.first("ocv", ignorenulls=True).over(whole), F.lit(0.0)).alias("entry_soc"),
        F.lit(IDLE).alias("entry_phase"),
        F.lit(0.0).alias("entry_elapsed"),
    )


def _block(table: pa.Table) -> tuple[dict[str, np.ndarray], dict, np.ndarray]:
    """A chunk's measurements and intervals as arrays, its constant columns, and the charge each sample adds."""
    block = {name: table[name].to_numpy() for name in MEASURED}
    fixed = {name: table[name][0].as_py() for name in [*CHUNK, *SETTINGS, *ENTRY]}
    before = np.nan if fixed["prev_time"] is None else fixed["prev_time"]
    step = np.diff(block["time_s"], prepend=before)
    block["dt"] = np.where(step <= 0.0, bat.MIN_STEP_S, step)
    return block, fixed, np.nan_to_num(block["current_a"] * block["dt"] / 3600.0 / fixed["capacity_ah"])


def _row(**values: object) -> pa.Table:
    return pa.table({name: [value] for name, value in values.items()})


def _sum_up_charge(table: pa.Table) -> pa.Table:
    _, fixed, charge = _block(table.sort_by("seq"))
    shift, low, high = clamp_of(charge)
    return _row(session_id=fixed["session_id"], chunk=fixed["chunk"], entry_soc=fixed["entry_soc"], shift=shift, low=low, high=high)


def _chain_charge(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk")
    soc, entries = chunks["entry_soc"].iloc[0], []
    for shift, low, high in zip(chunks["shift"], chunks["low"], chunks["high"], strict=True):
        entries.append(soc)
        soc = min(high, max(low, soc + shift))
    return chunks[CHUNK].assign(entry_soc=entries)


def _sum_up_phases(table: pa.Table) -> pa.Table:
    """The phase at a chunk's end for each phase at its start.

    Who starts in transition leaves it within its first seconds, so for that
    phase the steps up to then are kept, with the last sample that could end the
    charge afterwards.
    """
    block, fixed, charge = _block(table.sort_by("seq"))
    block["estimated_soc"] = clamped_path(fixed["entry_soc"], charge)
    ends = {name: phase_codes(block, start, 0.0, fixed) for name, start in (("idle", IDLE), ("cc", CC), ("cv", CV))}
    hard_stop, tapered = full_conditions(block, fixed["target_soc"])
    steps = np.nan_to_num(block["dt"])
    steps = steps[: first_after(-1, np.cumsum(steps) >= bat.TRANSITION_S) + 1]
    last_tapered = int(np.flatnonzero(tapered)[-1]) if tapered.any() else -1
    after = {f"after_{name}": int(codes[-1]) for name, (codes, _) in ends.items()}
    waited = {f"waited_{name}": elapsed for name, (_, elapsed) in ends.items()}
    return _row(session_id=fixed["session_id"], chunk=fixed["chunk"], **after, **waited, stops=bool(hard_stop.any()), last_tapered=last_tapered, steps=steps.tolist())


def _chain_phases(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk")
    phase, elapsed, entries = IDLE, 0.0, []
    for own in chunks.itertuples():
        entries.append((phase, elapsed))
        if phase == TRANSITION:
            waited = np.cumsum([elapsed, *own.steps])[1:]
            begins = first_after(-1, waited >= bat.TRANSITION_S)
            if own.stops or own.last_tapered > begins:
                phase = FULL
            elif begins < waited.size:
                phase = CV
            elapsed = float(waited[-1])
        elif phase != FULL:
            name = {IDLE: "idle", CC: "cc", CV: "cv"}[phase]
            phase, elapsed = getattr(own, f"after_{name}"), getattr(own, f"waited_{name}")
    phases, waits = zip(*entries, strict=True)
    return chunks[CHUNK].assign(entry_phase=np.array(phases, np.int32), entry_elapsed=waits)


def _run_chunk(table: pa.Table) -> pa.Table:
    table = table.sort_by("seq")
    block, fixed, charge = _block(table)
    block["estimated_soc"] = clamped_path(fixed["entry_soc"], charge)
    codes, _ = phase_codes(block, fixed["entry_phase"], fixed["entry_elapsed"], fixed)
    names = np.array(bat.PHASE_ORDER, dtype=object)
    before = names[fixed["entry_phase"]] if fixed["prev_time"] is not None else None
    pwm = table["pwm"].combine_chunks()
    added = {
        "dt": pa.array(block["dt"], from_pandas=True),
        "estimated_soc": pa.array(block["estimated_soc"]),
        "state": pa.array(names[codes], pa.string()),
        "from_state": pa.array([before, *names[codes[:-1]]], pa.string()),
        "prev_pwm": pa.concat_arrays([pa.array([fixed["prev_pwm"]], pa.float64()), pwm.slice(0, len(pwm) - 1)]),
    }
    table = table.drop_columns(["chunk", *ENTRY])
    for name, values in added.items():
        table = table.append_column(name, values)
    return table


def _run_session(table: pa.Table) -> pa.Table:
    """A session of one chunk; its charge starts from the first reading, or 0 without any."""
    readings = table.sort_by("seq")["ocv_soc"].drop_null()
    start = [None, None, readings[0].as_py() if len(readings) else 0.0, IDLE, 0.0]
    for name, value in zip(ENTRY, start, strict=True):
        table = table.append_column(name, pa.repeat(pa.scalar(value, pa.int32() if name == "entry_phase" else pa.float64()), len(table)))
    return _run_chunk(table)


def _chunk_entries(rows: DataFrame) -> DataFrame:
    """What each chunk of sessions with several chunks starts with."""
    edges = written(_chunk_edges(rows), "charge-chunks")
    needed = rows.select(*CHUNK, *SETTINGS, *MEASURED)
    summed = needed.join(edges, CHUNK).groupBy(*CHUNK).applyInArrow(_sum_up_charge, "session_id long, chunk long, entry_soc double, shift double, low double, high double")
    charged = edges.drop("entry_soc").join(summed.groupBy("session_id").applyInPandas(_chain_charge, "session_id long, chunk long, entry_soc double"), CHUNK)
    charged = written(charged, "charge-entries")
    passed = needed.join(charged, CHUNK).groupBy(*CHUNK).applyInArrow(_sum_up_phases, PHASE_SUMMARY)
    phases = passed.groupBy("session_id").applyInPandas(_chain_phases, "session_id long, chunk long, entry_phase int, entry_elapsed double")
    return charged.drop("entry_phase", "entry_elapsed").join(phases, CHUNK)


def scan_sessions(rows: DataFrame, span: int = SPAN) -> DataFrame:
    """``rows`` with ``ADDED``: interval, charge estimate, phase, and the previous sample's phase and duty cycle.

    ``rows`` are distinct samples with their session's settings and ocv_soc, and
    with their ``chunk`` if they are spread by it. The charge starts from a
    session's first voltage reading, or 0 without any.
    """
    if span != SPAN or "chunk" not in rows.columns:
        rows = rows.withColumn("chunk", chunk_of(F.col("seq"), span))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "chunk"]
    schema = ", ".join([*kept, *[f"{name} {kind}" for name, kind in ADDED.items()]])
    long = rows.groupBy("session_id").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last")).where("first < last")
    long = written(long.select("session_id"), "long-sessions")
    if long.isEmpty():
        return rows.groupBy(*CHUNK).applyInArrow(_run_session, schema)
    short = rows.join(long, "session_id", "left_anti").groupBy(*CHUNK).applyInArrow(_run_session, schema)
    rows = written(rows.join(long, "session_id", "left_semi"), "charge-samples")
    return short.unionByName(rows.join(_chunk_entries(rows), CHUNK).groupBy(*CHUNK).applyInArrow(_run_chunk, schema))


def previous_times(samples: DataFrame, span: int = SPAN) -> DataFrame:
    """``samples`` with the time_s of the session's previous sample as ``prev_time``."""
    rows = written(samples.withColumn("chunk", chunk_of(F.col("seq"), span)), "sample-times")
    last = rows.groupBy(*CHUNK).agg(F.max_by("time_s", "seq").alias("last"))
    before = last.select(*CHUNK, F.lag("last").over(Window.partitionBy("session_id").orderBy("chunk")).alias("entry_time"))
    own = F.lag("time_s").over(Window.partitionBy(*CHUNK).orderBy("seq"))
    return rows.withColumn("own", own).join(before, CHUNK).withColumn("prev_time", F.coalesce("own", "entry_time")).drop("own", "entry_time", "chunk")
