"""Delivered weather observations to one row per station and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvolt.functions.text import base_name
from solvolt.functions.timefn import floor_minute

WEATHER_VALUES = ["temp_c", "humidity_pct", "cloud_tenths", "irradiance_mj", "sunshine_hr"]


def ingest_weather(obs: DataFrame) -> DataFrame:
    """One row per (station_id, minute-floored ts); later correction files win.

    Order of preference among rows of one key: greatest file base name, then the
    latest unfloored time, then the greatest full path. A ``max`` over a struct in
    that order picks the winner in one aggregation with map-side partial
    aggregation; the winner's values are copied unchanged, NULL kept.
    """
    winner = F.max(
        F.struct(
            base_name(F.col("src_file")).alias("b"),
            F.col("ts").alias("raw_ts"),
            F.col("src_file").alias("src_file"),
            *[F.col(c) for c in WEATHER_VALUES],
        )
    ).alias("w")
    grouped = obs.groupBy("station_id", floor_minute(F.col("ts")).alias("ts")).agg(winner)
    return grouped.select(
        "station_id", "ts", *[F.col(f"w.{c}").alias(c) for c in WEATHER_VALUES], F.col("w.src_file").alias("src_file")
    )
