"""The hourly solar series and its features.

The order of the steps is part of the result: forward fill first, then
calendar, sun and clear-sky columns, then irradiance volatility (which still
sees outlier hours), then outlier removal, and only then lags, rolling means
and the seasonal profile, which see the surviving rows only. Hand-blocked
hours are removed last, after they have fed the lags and the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvolt.functions import solar
from solvolt.functions.timefn import (
    epoch_seconds,
    hour_cos,
    hour_of_day,
    hour_sin,
    local_to_utc,
    month_of,
    season_of,
    weekday_monday0,
)
from solvolt.operators import timeseries as tsx
from solvolt.operators.weather import WEATHER_VALUES

KEYS = ["plant"]
SERIES_VALUES = ["power_mwh", *WEATHER_VALUES]
DEFAULT_TURBIDITY = 3.0

DAILY_LAG_ROWS = [24, 48, 72, 96, 120, 144, 168]
HOURLY_LAG_ROWS = [1, 2, 3, 4, 5, 6]
PROFILE_COLUMNS = [
    "seasonal_hourly_mean",
    "seasonal_hourly_median",
    "seasonal_hourly_q25",
    "seasonal_hourly_q75",
]
ROLLING_COLUMNS = [
    "temp_roll_mean_3h",
    "humidity_roll_mean_3h",
    "cloud_roll_mean_3h",
    "power_roll_mean_3h",
    "irradiance_volatility_3h",
]

# The 34 model inputs, grouped as weather, calendar, daily lags, hourly lags,
# seasonal profile, sun, rolling.
FEATURES = [
    *WEATHER_VALUES,
    "hour",
    "dayofweek",
    "hour_sin",
    "hour_cos",
    *[f"power_lag_{k}h" for k in DAILY_LAG_ROWS],
    *[f"power_lag_{k}h" for k in HOURLY_LAG_ROWS],
    *PROFILE_COLUMNS,
    "solar_azimuth",
    "solar_altitude",
    "clearsky_ghi",
    *ROLLING_COLUMNS,
]


def hourly_series(generation: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Join hourly generation to its plant's station weather at the same hour.

    Inner joins: hours without a partner on either side drop out and NULL keys
    never match. The site lookup is a small dimension (broadcast when adaptive
    execution measures it small); the weather join shuffles both sides on
    (station_id, ts), a key with one row per station-hour, so no key is hot.
    """
    with_station = generation.join(sites.select("plant", "station_id"), "plant", "inner")
    joined = with_station.join(weather.drop("src_file"), ["station_id", "ts"], "inner")
    return joined.select("plant", "ts", *SERIES_VALUES).withColumn("row_index", tsx.row_index(KEYS))


def fill_series(hourly: DataFrame) -> DataFrame:
    """Forward fill every measurement per plant, then 0 for leading gaps."""
    return tsx.forward_fill(hourly.drop("row_index"), KEYS, SERIES_VALUES)


def add_calendar(df: DataFrame) -> DataFrame:
    hour = hour_of_day(F.col("ts"))
    return df.withColumns(
        {
            "hour": hour,
            "dayofweek": weekday_monday0(F.col("ts")),
            "month": month_of(F.col("ts")),
        }
    ).withColumns(
        {
            "season": season_of(F.col("month")),
            "hour_sin": hour_sin(F.col("hour")),
            "hour_cos": hour_cos(F.col("hour")),
        }
    )


def add_sun(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add solar_azimuth, solar_altitude (apparent) and clearsky_ghi per plant-hour.

    Sites is a small dimension joined by plant. The formulas run as staged
    projections of native math so the expression trees stay small.
    """
    site = sites.select(
        "plant",
        F.col("tz").alias("_tz"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.col("altitude_m").alias("_alt"),
        F.coalesce(F.col("linke_turbidity"), F.lit(DEFAULT_TURBIDITY)).alias("_tl"),
    )
    staged = df.join(site, "plant", "left")
    staged = staged.withColumn("_n", solar.days_since_j2000(epoch_seconds(local_to_utc(F.col("ts"), F.col("_tz")))))
    staged = staged.withColumns(
        {"_g": solar.mean_anomaly(F.col("_n")), "_eps": solar.obliquity(F.col("_n"))}
    )
    staged = staged.withColumn("_lam", solar.ecliptic_longitude(F.col("_n"), F.col("_g")))
    staged = staged.withColumns(
        {
            "_dec": solar.declination(F.col("_lam"), F.col("_eps")),
            "_ra": solar.right_ascension(F.col("_lam"), F.col("_eps")),
        }
    )
    staged = staged.withColumn("_ha", solar.hour_angle(F.col("_n"), F.col("_lon"), F.col("_ra")))
    staged = staged.withColumns(
        {
            "solar_azimuth": solar.azimuth(F.col("_dec"), F.col("_lat"), F.col("_ha")),
            "_elev": solar.geometric_elevation(F.col("_dec"), F.col("_lat"), F.col("_ha")),
        }
    )
    staged = staged.withColumn("solar_altitude", solar.apparent_elevation(F.col("_elev")))
    staged = staged.withColumn(
        "clearsky_ghi",
        solar.ineichen_ghi(90.0 - F.col("solar_altitude"), F.col("_g"), F.col("_alt"), F.col("_tl")),
    )
    return staged.drop("_tz", "_lat", "_lon", "_alt", "_tl", "_n", "_g", "_eps", "_lam", "_dec", "_ra", "_ha", "_elev")


def add_clearness(df: DataFrame) -> DataFrame:
    return df.withColumn("irradiance_w", solar.irradiance_watts(F.col("irradiance_mj"))).withColumn(
        "clearness_index", solar.clearness(F.col("irradiance_w"), F.col("clearsky_ghi"))
    )


def add_volatility(df: DataFrame) -> DataFrame:
    return df.withColumn("irradiance_volatility_3h", tsx.rolling_std(KEYS, "irradiance_mj", 3))


def add_outlier_flags(
    df: DataFrame,
    outage_ghi: float = 200.0,
    outage_power: float = 1.0,
    clear_ghi: float = 600.0,
    clear_index: float = 0.25,
) -> DataFrame:
    """Flag outage hours (bright sky, low output) and implausibly dark hours."""
    outage = (F.col("clearsky_ghi") > outage_ghi) & (F.col("power_mwh") < outage_power)
    low = (F.col("clearsky_ghi") > clear_ghi) & (F.col("clearness_index") < clear_index)
    return df.withColumns(
        {
            "outage": F.coalesce(outage, F.lit(False)),
            "low_clearness": F.coalesce(low, F.lit(False)),
        }
    ).withColumn("outlier", F.col("outage") | F.col("low_clearness"))


def drop_outliers(flagged: DataFrame) -> DataFrame:
    """Keep rows whose outlier flag is not true; no shuffle."""
    return flagged.where(~F.coalesce(F.col("outlier"), F.lit(False)))


def add_lag_features(df: DataFrame, by: str = "rows") -> DataFrame:
    """Earlier power of the same plant: so many rows before, or with ``by="time"``, so many hours.

    Across missing hours, rows reach further back than their names say, while
    lags by time are NULL.
    """
    lags = {"rows": tsx.lags, "time": tsx.lags_by_time}[by]
    df = lags(df, KEYS, "power_mwh", DAILY_LAG_ROWS, "power_lag_{}h")
    return lags(df, KEYS, "power_mwh", HOURLY_LAG_ROWS, "power_lag_{}h")


def add_rolling_means(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "temp_roll_mean_3h": tsx.rolling_mean(KEYS, "temp_c"),
            "humidity_roll_mean_3h": tsx.rolling_mean(KEYS, "humidity_pct"),
            "cloud_roll_mean_3h": tsx.rolling_mean(KEYS, "cloud_tenths"),
            "power_roll_mean_3h": tsx.prior_rolling_mean(KEYS, "power_mwh"),
        }
    )


def seasonal_profile(df: DataFrame, keys: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Mean and quartiles of power per (plant, season, hour).

    ``exact`` uses ``percentile`` (linear interpolation between neighbours, as
    pandas and DuckDB's ``quantile_cont``); it buffers each group's values, which
    stay small because a group is one plant's hour of one season. With
    ``exact=False`` it uses ``percentile_approx`` at 1/10,000 relative rank
    error, which returns values of the group and keeps a fixed-size sketch per
    group for arbitrarily long histories.
    """
    keys = keys or KEYS
    p = F.col("power_mwh")
    if exact:
        q = F.percentile(p, [0.25, 0.5, 0.75])
    else:
        q = F.percentile_approx(p, [0.25, 0.5, 0.75], 10000)
    agg = df.groupBy(*keys, "season", "hour").agg(F.avg(p).alias("seasonal_hourly_mean"), q.alias("_q"))
    return agg.select(
        *keys,
        F.col("season").cast("long").alias("season"),
        F.col("hour").cast("long").alias("hour"),
        "seasonal_hourly_mean",
        F.col("_q")[1].cast("double").alias("seasonal_hourly_median"),
        F.col("_q")[0].cast("double").alias("seasonal_hourly_q25"),
        F.col("_q")[2].cast("double").alias("seasonal_hourly_q75"),
    )


def profile_sketches(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """What a month adds to the seasonal profile: per hour of day, the sum, the count and a quantile sketch of power.

    A table of these, one partition per ``period``, can grow month by month.
    """
    period = F.date_format("ts", "yyyy-MM").alias("period")
    return df.where("power_mwh IS NOT NULL").groupBy(*(keys or KEYS), period, "season", "hour").agg(
        F.sum("power_mwh").alias("total"), F.count("power_mwh").alias("rows"), F.kll_sketch_agg_double("power_mwh", 400).alias("sketch")
    )


def profile_from_sketches(sketches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The seasonal profile over all periods: exact means, and quartiles that are values of the data close to the exact rank."""
    merged = sketches.groupBy(*(keys or KEYS), F.col("season").cast("long").alias("season"), F.col("hour").cast("long").alias("hour")).agg(
        (F.sum("total") / F.sum("rows")).alias("seasonal_hourly_mean"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    ranks = {"seasonal_hourly_median": 0.5, "seasonal_hourly_q25": 0.25, "seasonal_hourly_q75": 0.75}
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()]
    return merged.select(*(keys or KEYS), "season", "hour", "seasonal_hourly_mean", *quartiles)


def join_profile(df: DataFrame, profile: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Left join of the profile on (plant, season, hour); the profile is small per plant."""
    keys = keys or KEYS
    return df.join(profile, [*keys, "season", "hour"], "left")


def add_profile(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every row with the :func:`seasonal_profile` of all rows of its (plant, season, hour).

    The same values as joining the profile of ``df`` to ``df``, but the rows are
    computed once and stay in the tasks that already hold their plant.
    """
    same_hour = Window.partitionBy(*(keys or KEYS), "season", "hour")
    p = F.col("power_mwh")
    profiled = df.withColumns({"seasonal_hourly_mean": F.avg(p).over(same_hour), "_q": F.percentile(p, [0.25, 0.5, 0.75]).over(same_hour)})
    ranks = {"seasonal_hourly_median": 1, "seasonal_hourly_q25": 0, "seasonal_hourly_q75": 2}
    return profiled.withColumns({name: F.col("_q")[i].cast("double") for name, i in ranks.items()}).drop("_q")


def exclude_hours(df: DataFrame, blocked: DataFrame) -> DataFrame:
    """Anti-join on ts against the listed hours; repeats and notes do not matter."""
    hours = blocked.where(F.col("ts").isNotNull()).select("ts").distinct()
    return df.join(hours, "ts", "left_anti").select(*df.columns)


def matched_hours(df: DataFrame, blocked: DataFrame) -> DataFrame:
    """One row: how many rows of ``df`` the blocked hours match."""
    hours = blocked.where(F.col("ts").isNotNull()).select("ts").distinct()
    return df.join(hours, "ts", "left_semi").agg(F.count(F.lit(1)).alias("matched_rows"))


def enriched_series(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Filled series with calendar, sun, clear-sky, clearness and volatility columns.

    Sun columns depend only on the plant and the hour, so they are added before
    the forward-fill window. The window then hands them on as plain columns,
    which keeps later filters on the outlier flags from being rewritten into
    the whole sun-geometry expression.
    """
    filled = fill_series(add_sun(hourly, sites))
    return add_volatility(add_clearness(add_calendar(filled)))


def feature_table(hourly: DataFrame, sites: DataFrame, blocked: DataFrame) -> DataFrame:
    """The cleaned 34-feature table per (plant, ts), target power_mwh.

    Rows missing any feature (a plant's first 168 surviving rows) are dropped,
    then the blocked hours.
    """
    enriched = enriched_series(hourly, sites)
    surviving = drop_outliers(add_outlier_flags(enriched))
    with_history = add_rolling_means(add_lag_features(surviving))
    features = add_profile(with_history).select("plant", "ts", "power_mwh", "season", "month", *FEATURES)
    complete = features.na.drop("any", subset=FEATURES)
    return exclude_hours(complete, blocked)
