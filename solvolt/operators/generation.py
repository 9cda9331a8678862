"""Delivered wide generation rows: cleanup, reshaping, file reports and dedup.

A delivery row is (src_file, plant, day, h1..h24). Labels arrive padded with
assorted Unicode whitespace, some plants are unknown (wind units), some days are
not dates, and the last day of a week is often delivered again in the next
week's file. The latest delivery (greatest file base name) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvolt.functions.text import base_name, iso_date, strip_label
from solvolt.functions.timefn import hour_ending_ts
from solvolt.sources.tables import HOUR_COLUMNS

UNKNOWN_PLANT = "unknown_plant"
BAD_DAY = "bad_day"


def known_plants(sites: DataFrame) -> DataFrame:
    """One row per known plant label, flagged ``known``; small dimension."""
    return sites.select(F.col("plant").alias("_known_plant"), F.lit(True).alias("known")).distinct()


def classify_rows(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the stripped label, the parsed day and a rejection reason (NULL = kept).

    The label lookup joins a small dimension; adaptive execution broadcasts it
    when its measured size is below the broadcast threshold and falls back to a
    sort-merge join (with skew splitting) when it is not.
    """
    labelled = gen.withColumn("plant_label", strip_label(F.col("plant"))).withColumn(
        "day_date", iso_date(F.col("day"))
    )
    joined = labelled.join(
        known_plants(sites), labelled["plant_label"] == F.col("_known_plant"), "left"
    ).drop("_known_plant")
    known = F.coalesce(F.col("known"), F.lit(False))
    return joined.withColumn("known", known).withColumn(
        "reject_reason",
        F.when(~known, F.lit(UNKNOWN_PLANT)).when(F.col("day_date").isNull(), F.lit(BAD_DAY)),
    )


def quarantined_rows(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Delivered rows that cannot be loaded, with the reason."""
    return classify_rows(gen, sites).where(F.col("reject_reason").isNotNull()).select(
        "src_file", "plant", "day", *HOUR_COLUMNS, "reject_reason"
    )


def latest_delivery_per_day(kept: DataFrame) -> DataFrame:
    """Collapse delivered rows to one per (plant, day): the latest file wins.

    The winner is the row with the greatest file base name. Rows tied on base
    name combine hour by hour (largest non-NULL value) and keep the greatest
    full path. ``max`` over a (base name, value) struct does all of this in one
    hash aggregation with map-side partial aggregation, so repeated deliveries of
    a hot plant-day are combined before the shuffle.
    """
    base = base_name(F.col("src_file"))
    aggs = [F.max(F.struct(base.alias("b"), F.col(h).alias("v"))).alias(h) for h in HOUR_COLUMNS]
    aggs.append(F.max(F.struct(base.alias("b"), F.col("src_file").alias("v"))).alias("src_file"))
    grouped = kept.groupBy(F.col("plant_label").alias("plant"), F.col("day_date").alias("day")).agg(
        *aggs
    )
    return grouped.select("plant", "day", *[F.col(f"{c}.v").alias(c) for c in HOUR_COLUMNS + ["src_file"]])


def hours_to_rows(wide: DataFrame, day_col: str, keep: list[str]) -> DataFrame:
    """Turn the 24 hour columns into (hour, ts, power_mwh) rows, NULL cells kept."""
    cells = F.array(
        *[F.struct(F.lit(k).cast("long").alias("hour"), F.col(f"h{k}").alias("power_mwh")) for k in range(1, 25)]
    )
    exploded = wide.select(*keep, F.col(day_col).alias("_day"), F.inline(cells))
    return exploded.withColumn("ts", hour_ending_ts(F.col("_day"), F.col("hour"))).drop("_day")


def ingest_generation(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean hourly generation: one row per (known plant, hour-ending ts)."""
    kept = classify_rows(gen, sites).where(F.col("reject_reason").isNull())
    daily = latest_delivery_per_day(kept)
    hourly = hours_to_rows(daily, "day", ["plant", "src_file"])
    return hourly.select("plant", "ts", "power_mwh", "src_file")


def generation_versions(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Every value that a plant-hour ever had, with the delivery that brought it and the one that changed it.

    A delivery is all rows of one file base name. ``valid_to`` is NULL for
    values that still hold. One shuffle by plant and day serves all steps.
    """
    kept = classify_rows(gen, sites).where(F.col("reject_reason").isNull())
    delivered = kept.groupBy(F.col("plant_label").alias("plant"), F.col("day_date").alias("day"), base_name(F.col("src_file")).alias("valid_from"))
    wide = delivered.agg(*[F.max(name).alias(name) for name in HOUR_COLUMNS]).repartition("plant", "day")
    order = Window.partitionBy("plant", "day", "hour").orderBy("valid_from")
    hours = hours_to_rows(wide.withColumn("_date", F.col("day")), "_date", ["plant", "day", "valid_from"])
    value = F.struct("power_mwh")
    changed = hours.withColumn("before", F.lag(value).over(order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(value))
    return changed.select("plant", "ts", "power_mwh", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def unpivot_hours(gen: DataFrame) -> DataFrame:
    """Every delivered row as 24 hour-ending rows, labels and days as delivered."""
    with_day = gen.withColumn("_date", iso_date(F.col("day")))
    rows = hours_to_rows(with_day, "_date", ["src_file", "plant", "day"])
    return rows.select("src_file", "plant", "day", "hour", "ts", "power_mwh")


def file_report(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct stripped labels, kept rows, bad-day rows, status."""
    rows = classify_rows(gen, sites)
    report = rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("plant_label")).alias("labels"),
        F.count_if(F.col("reject_reason").isNull()).alias("kept_rows"),
        F.count_if(F.col("known") & F.col("day_date").isNull()).alias("bad_day_rows"),
    )
    return report.withColumn(
        "status", F.when(F.col("kept_rows") > 0, F.lit("loaded")).otherwise(F.lit("no_known_plant"))
    )


def distinct_plants(gen: DataFrame, sites: DataFrame) -> DataFrame:
    """Per delivered file, each distinct stripped label with its row count and whether it is known."""
    rows = classify_rows(gen, sites)
    return rows.groupBy("src_file", F.col("plant_label").alias("plant")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("known").alias("known")
    )
