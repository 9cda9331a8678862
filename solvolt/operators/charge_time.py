"""How long a running charge still takes, told from one sample, its phase and its session's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvolt.functions import battery as bat
from solvolt.session import written

CHARGING = [bat.CC, bat.TRANSITION, bat.CV]
#: Before and after the voltage limit is reached: the time of a whole charge at nominal current, and of the missing
#: part; then also how far the current has fallen. All grow with the cell, so cells of any size share the weights.
TERMS = ["whole_rising", "missing_rising", "whole_limited", "missing_limited", "fallen_limited"]
LEAST_SHARE = 0.01
MICROS_PER_DAY = 86_400_000_000


def early_sessions(samples: DataFrame, train_percent: int = 80) -> DataFrame:
    """(session_id, early) per session: whether it is among the first ``train_percent`` by start, ties by id.

    The last early session is looked up within its day, found by the counts of
    all days, so that no task sorts all sessions. The starts are stored: of a table
    Spark knows the size, and need not shuffle all samples to join a small one.
    """
    starts = written(samples.groupBy("session_id").agg(F.min_by(F.unix_micros("ts"), "seq").alias("started")), "session-starts")
    day = F.expr(f"started div {MICROS_PER_DAY}")
    days = starts.groupBy(day.alias("day")).agg(F.count("*").alias("sessions")).orderBy("day").collect()
    left = sum(row["sessions"] for row in days) * train_percent // 100
    early = F.lit(False)
    for row in days:
        if 0 < left <= row["sessions"]:
            last = starts.where(day == row["day"]).orderBy("started", "session_id").offset(left - 1).first()
            early = (F.col("started") < last["started"]) | (F.col("started") == last["started"]) & (F.col("session_id") <= last["session_id"])
        left -= row["sessions"]
    return starts.select("session_id", early.alias("early"))


def time_terms(analysed: DataFrame) -> DataFrame:
    """(session_id, seq, actual_s, terms) for every charging sample; ``actual_s`` is NULL if the session never gets full."""
    full = written(analysed.where(F.col("state") == bat.FULL).groupBy("session_id").agg(F.min_by("time_s", "seq").alias("full_s")), "full-charges")
    nominal = F.when(F.col("max_current_a") > 0, F.col("max_current_a")).otherwise(bat.DEFAULT_MAX_CURRENT_A)
    whole = F.col("capacity_ah") * 3600 / nominal
    missing = whole * (1 - F.col("estimated_soc"))
    fallen = -whole * F.log(F.greatest(F.coalesce(F.col("current_a") / nominal, F.lit(1.0)), F.lit(LEAST_SHARE)))
    rising = F.col("state") == bat.CC
    terms = [F.when(rising, whole), F.when(rising, missing), F.when(~rising, whole), F.when(~rising, missing), F.when(~rising, fallen)]
    rows = analysed.where(F.col("state").isin(CHARGING)).join(full, "session_id", "left")
    return rows.select("session_id", "seq", (F.col("full_s") - F.col("time_s")).alias("actual_s"), *[F.coalesce(term, F.lit(0.0)).alias(name) for term, name in zip(terms, TERMS, strict=True)])
