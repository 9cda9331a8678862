"""What a day's output can be told from when the day begins: the sun, the days before, and last evening's clouds.

All terms are 0 when the sun is down and no night before brought output, so a
weighted sum of them needs no rule for the night. Where a term is unknown, a
share of the clear-sky radiation takes its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvolt.functions.timefn import hour_ending_ts
from solvolt.operators.features import add_sun

TERMS = ["sun", "yesterday", "week", "clouded_sun", "sun_without_yesterday", "sun_without_week", "sun_without_clouds"]
HALF_HOUR = "INTERVAL 30 MINUTES"
#: Clouds of the hours from here on, until midnight, stand for the coming day.
EVENING = 19


def day_of(ts: Column) -> Column:
    """The day in which the hour ending at ``ts`` lies; 00:00 ends the day before."""
    return F.to_date(ts - F.expr("INTERVAL 1 HOUR"))


def delivered_days(generation: DataFrame) -> list[dt.date]:
    """The distinct days of all plants together, in order: one value per calendar day, however many plants there are."""
    return sorted(row[0] for row in generation.select(day_of(F.col("ts"))).distinct().collect())


def split_days(days: list[dt.date], train_percent: int = 80) -> tuple[list[dt.date], list[dt.date]]:
    """The first days, to learn from, and the later ones to forecast, with the day that follows the last."""
    cut = len(days) * train_percent // 100
    return days[:cut], days[cut:] + [days[-1] + dt.timedelta(days=1)] if days else []


def _evening_clouds(weather: DataFrame) -> DataFrame:
    """(station_id, day, clouds): the mean cloud cover, 0 to 1, of the evening before ``day``."""
    evening = weather.where(F.hour(F.col("ts") - F.expr("INTERVAL 1 HOUR")) >= EVENING - 1)
    return evening.groupBy("station_id", F.date_add(day_of(F.col("ts")), 1).alias("day")).agg((F.avg("cloud_tenths") / 10).alias("clouds"))


def day_terms(generation: DataFrame, weather: DataFrame, sites: DataFrame, days: list[dt.date]) -> DataFrame:
    """(plant, day, ts, actual, scale, terms) for every plant of ``generation`` and hour of ``days``.

    ``scale`` is the plant's capacity; terms are shares of it. Nothing of a day
    or of later ones goes into its terms.
    """
    listed = F.explode(F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>"))
    hours = generation.select("plant").distinct().select("plant", listed.alias("day")).select("*", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hour"))
    hours = hours.withColumn("ts", hour_ending_ts(F.col("day"), F.col("hour")))
    power = generation.select("plant", "ts", F.col("power_mwh").alias("actual"))
    scale = F.when(F.col("capacity_mw") > 0, F.col("capacity_mw")).otherwise(1.0)
    rows = hours.join(power, ["plant", "ts"], "left").join(sites.select("plant", "station_id", scale.alias("scale")), "plant")
    rows = rows.join(_evening_clouds(weather), ["station_id", "day"], "left")
    # The hour's energy follows the sun in the middle of the hour.
    rows = add_sun(rows.withColumn("ts", F.col("ts") - F.expr(HALF_HOUR)), sites).withColumn("ts", F.col("ts") + F.expr(HALF_HOUR))

    share, sun = F.col("actual") / F.col("scale"), F.col("clearsky_ghi") / 1000
    before = Window.partitionBy("plant", "hour").orderBy(F.unix_date("day"))
    known = rows.withColumns({"sun": sun, "last": F.avg(share).over(before.rangeBetween(-1, -1)), "mean": F.avg(share).over(before.rangeBetween(-7, -1))})

    def sun_without(name: str) -> Column:
        return F.when(F.col(name).isNull(), F.col("sun")).otherwise(0.0)

    return known.select(
        "plant", "day", "ts", "actual", "scale", "sun",
        F.coalesce("last", F.lit(0.0)).alias("yesterday"),
        F.coalesce("mean", F.lit(0.0)).alias("week"),
        F.coalesce(F.col("sun") * F.col("clouds"), F.lit(0.0)).alias("clouded_sun"),
        sun_without("last").alias("sun_without_yesterday"),
        sun_without("mean").alias("sun_without_week"),
        sun_without("clouds").alias("sun_without_clouds"),
    )
