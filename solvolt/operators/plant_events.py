"""What went wrong at a plant and when: outages, and stretches without values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvolt.functions.timefn import hour_of_day, month_of, season_of

#: Irradiation of an hour, in MJ/m², in which a plant must produce: 200 W/m².
BRIGHT_MJ = 0.72


def outages(hourly: DataFrame, profile: DataFrame, bright_mj: float = BRIGHT_MJ) -> DataFrame:
    """One row per outage of a plant: its first and last hour, its hours, and the energy they usually bring.

    An outage hour is bright but without output. An outage lasts until the plant
    produces again, so nights, NULLs and missing hours don't end it: its hours
    are those with the same number of producing hours before them.
    """
    before = Window.partitionBy("plant").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = hourly.select("plant", "ts", "power_mwh", "irradiance_mj", F.count_if(F.col("power_mwh") > 0).over(before).alias("produced"))
    out = counted.where((F.col("power_mwh") <= 0) & (F.col("irradiance_mj") > bright_mj))
    out = out.withColumns({"season": season_of(month_of(F.col("ts"))), "hour": hour_of_day(F.col("ts"))})
    usual = profile.select("plant", "season", "hour", "seasonal_hourly_median")
    return out.join(usual, ["plant", "season", "hour"], "left").groupBy("plant", "produced").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("outage_hours"), F.sum("seasonal_hourly_median").alias("lost_mwh")
    ).drop("produced")


def coverage_gaps(generation: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per unbroken run of hours in which a plant lacks the same of output and weather.

    Every full hour from a plant's first to its last counts. Output is missing
    without a row or value, weather without any observation of the plant's
    station.
    """
    span = generation.groupBy("plant").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    hours = span.select("plant", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    values = generation.where("power_mwh IS NOT NULL").select("plant", "ts", F.lit(False).alias("generation_missing"))
    seen = weather.select("station_id", "ts", F.lit(False).alias("weather_missing"))
    flags = hours.join(values, ["plant", "ts"], "left").join(sites.select("plant", "station_id"), "plant", "left").join(seen, ["station_id", "ts"], "left")
    names = ["generation_missing", "weather_missing"]
    flags = flags.select("plant", "ts", *[F.coalesce(name, F.lit(True)).alias(name) for name in names])
    # Hours with equal flags are one run if as many other hours lie before each of them.
    own = Window.partitionBy("plant", *names).orderBy("ts")
    series = Window.partitionBy("plant").orderBy("ts")
    runs = flags.withColumn("others", F.row_number().over(series) - F.row_number().over(own)).where("generation_missing OR weather_missing")
    ends = [F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours")]
    return runs.groupBy("plant", *names, "others").agg(*ends).select("plant", "start_ts", "end_ts", "hours", *names)


def _month_begun(ts: Column) -> Column:
    """The month, yyyy-MM, in which the hour ending at ``ts`` began."""
    return F.date_format(ts - F.expr("INTERVAL 1 HOUR"), "yyyy-MM")


def performance_ratios(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy per plant and month against what the measured sunlight allows, and against the month's typical plant.

    Only hours with both an output value and sunlight count, outages included. A
    plant gives its full capacity at 1 kW/m², which is 3.6 MJ/m² in an hour.
    """
    lit = hourly.where("power_mwh IS NOT NULL AND irradiance_mj > 0")
    months = lit.groupBy("plant", _month_begun(F.col("ts")).alias("month")).agg(F.sum("power_mwh").alias("energy_mwh"), F.sum("irradiance_mj").alias("light"))
    allowed = months.join(sites.select("plant", "capacity_mw"), "plant").withColumn("expected_mwh", F.col("capacity_mw") * F.col("light") / 3.6)
    ratios = allowed.withColumn("performance_ratio", F.try_divide("energy_mwh", "expected_mwh"))
    typical = F.median("performance_ratio").over(Window.partitionBy("month"))
    return ratios.select("plant", "month", "energy_mwh", "expected_mwh", "performance_ratio", F.try_divide("performance_ratio", typical).alias("relative_ratio"))


def monthly_energy(generation: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy, measured hours and capacity factor per plant and month, and per month for all plants (plant NULL).

    An hour belongs to the month in which it began. Hours without a value count
    for nothing, neither as energy nor as capacity.
    """
    month = _month_begun(F.col("ts")).alias("month")
    hours = generation.join(sites.select("plant", "capacity_mw"), "plant", "left").select("plant", month, "power_mwh", "capacity_mw")
    capacity: Column = F.sum(F.when(F.col("power_mwh").isNotNull(), F.col("capacity_mw")))
    plants = hours.groupBy("plant", "month").agg(F.sum("power_mwh").alias("energy"), F.count("power_mwh").alias("measured"), capacity.alias("capacity"))
    totals = plants.groupingSets([[F.col("plant"), F.col("month")], [F.col("month")]], "plant", "month").agg(
        F.sum("energy").alias("energy_mwh"), F.sum("measured").alias("measured_hours"), F.sum("capacity").alias("capacity")
    )
    return totals.withColumn("capacity_factor", F.try_divide("energy_mwh", "capacity")).drop("capacity")
