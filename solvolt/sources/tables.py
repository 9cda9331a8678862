"""Stored tables: their schemas and a reader that enforces them.

Every read names its schema explicitly, so a drifting file fails loudly instead
of silently changing types, and Spark prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

HOUR_COLUMNS = [f"h{k}" for k in range(1, 25)]

PLANT_SITES = StructType(
    [
        StructField("plant", StringType()),
        StructField("station_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("altitude_m", DoubleType()),
        StructField("tz", StringType()),
        StructField("linke_turbidity", DoubleType()),
        StructField("capacity_mw", DoubleType()),
    ]
)

GEN_DAILY = StructType(
    [
        StructField("src_file", StringType()),
        StructField("plant", StringType()),
        StructField("day", StringType()),
        *[StructField(c, DoubleType()) for c in HOUR_COLUMNS],
    ]
)

WEATHER_OBS = StructType(
    [
        StructField("src_file", StringType()),
        StructField("station_id", LongType()),
        StructField("station_name", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("temp_c", DoubleType()),
        StructField("humidity_pct", DoubleType()),
        StructField("cloud_tenths", DoubleType()),
        StructField("irradiance_mj", DoubleType()),
        StructField("sunshine_hr", DoubleType()),
        StructField("temp_qc", IntegerType()),
        StructField("humidity_qc", IntegerType()),
        StructField("sunshine_qc", IntegerType()),
        StructField("irradiance_qc", IntegerType()),
        StructField("cloud_form", StringType()),
    ]
)

BLOCKED_HOURS = StructType(
    [StructField("ts", TimestampNTZType()), StructField("note", StringType())]
)

CHARGE_SESSIONS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("charger_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("target_soc", DoubleType()),
        StructField("max_current_a", DoubleType()),
        StructField("capacity_ah", DoubleType()),
        StructField("start_seq", LongType()),
    ]
)

CHARGE_LOG = StructType(
    [
        StructField("session_id", LongType()),
        StructField("charger_id", LongType()),
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("time_s", DoubleType()),
        StructField("voltage_v", DoubleType()),
        StructField("current_a", DoubleType()),
        StructField("temp_c", DoubleType()),
        StructField("pwm", DoubleType()),
        StructField("soc", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)

SCHEMAS = {
    "plant_sites": PLANT_SITES,
    "gen_daily": GEN_DAILY,
    "weather_obs": WEATHER_OBS,
    "blocked_hours": BLOCKED_HOURS,
    "charge_sessions": CHARGE_SESSIONS,
    "charge_log": CHARGE_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
