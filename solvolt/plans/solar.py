"""Solar jobs: ingest, the hourly series, features, splits and quality counts.

Each function takes ``(spark, data_dir)``, reads the stored tables it needs
below ``data_dir`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.operators import features as feat
from solvolt.operators import generation as gen_ops
from solvolt.operators import plant_events, splits
from solvolt.operators.weather import ingest_weather as _ingest_weather
from solvolt.session import configure
from solvolt.sources.tables import read_table

KEYS = feat.KEYS


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


# Ingest ---------------------------------------------------------------------


def ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly generation, one row per (known plant, hour); latest delivery wins."""
    gen, sites = _tables(spark, data_dir, "gen_daily", "plant_sites")
    return gen_ops.ingest_generation(gen, sites)


def generation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered generation rows that cannot be loaded, with the reason."""
    gen, sites = _tables(spark, data_dir, "gen_daily", "plant_sites")
    return gen_ops.quarantined_rows(gen, sites)


def generation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value ever delivered for a plant-hour and the deliveries between which it held."""
    gen, sites = _tables(spark, data_dir, "gen_daily", "plant_sites")
    return gen_ops.generation_versions(gen, sites)


def unpivot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered generation row as 24 hour-ending rows."""
    (gen,) = _tables(spark, data_dir, "gen_daily")
    return gen_ops.unpivot_hours(gen)


def generation_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, labels, kept rows, bad-day rows and load status."""
    gen, sites = _tables(spark, data_dir, "gen_daily", "plant_sites")
    return gen_ops.file_report(gen, sites)


def distinct_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, each stripped plant label with its rows and whether it is known."""
    gen, sites = _tables(spark, data_dir, "gen_daily", "plant_sites")
    return gen_ops.distinct_plants(gen, sites)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per (station, hour); correction files win."""
    (obs,) = _tables(spark, data_dir, "weather_obs")
    return _ingest_weather(obs)


# Hourly series --------------------------------------------------------------


def build_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean generation joined to its station's weather, with a per-plant row index."""
    gen, obs, sites = _tables(spark, data_dir, "gen_daily", "weather_obs", "plant_sites")
    return feat.hourly_series(gen_ops.ingest_generation(gen, sites), _ingest_weather(obs), sites)


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fill_series(build_hourly_table(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series with gaps filled by the last known value, then 0."""
    return _filled(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), month, season and cyclic hour per plant-hour."""
    cal = feat.add_calendar(build_hourly_table(spark, data_dir))
    return cal.select("plant", "ts", "hour", "dayofweek", "month", "season", "hour_sin", "hour_cos")


def _sun(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = read_table(spark, data_dir, "plant_sites")
    return feat.add_sun(build_hourly_table(spark, data_dir), sites)


def solar_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sun azimuth and apparent elevation at each plant-hour."""
    return _sun(spark, data_dir).select("plant", "ts", "solar_azimuth", "solar_altitude")


def clear_sky_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled clear-sky global horizontal irradiance at each plant-hour."""
    return _sun(spark, data_dir).select("plant", "ts", "clearsky_ghi")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = read_table(spark, data_dir, "plant_sites")
    return feat.enriched_series(build_hourly_table(spark, data_dir), sites)


def clearness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured over clear-sky irradiance, clipped to [0, 1]."""
    return _enriched(spark, data_dir).select("plant", "ts", "irradiance_w", "clearsky_ghi", "clearness_index")


def irradiance_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row sample standard deviation of irradiance per plant."""
    df = feat.add_volatility(_filled(spark, data_dir))
    return df.select("plant", "ts", "irradiance_volatility_3h")


def hourly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power one to six rows earlier per plant."""
    df = feat.add_lag_features(_filled(spark, data_dir))
    return df.select("plant", "ts", *[f"power_lag_{k}h" for k in feat.HOURLY_LAG_ROWS])


def daily_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power 24, 48, ... 168 rows earlier per plant."""
    df = feat.add_lag_features(_filled(spark, data_dir))
    return df.select("plant", "ts", *[f"power_lag_{k}h" for k in feat.DAILY_LAG_ROWS])


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row weather means and the mean power of the three previous rows."""
    df = feat.add_rolling_means(_filled(spark, data_dir))
    return df.select(
        "plant", "ts", "temp_roll_mean_3h", "humidity_roll_mean_3h", "cloud_roll_mean_3h", "power_roll_mean_3h"
    )


# Outliers -------------------------------------------------------------------


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_outlier_flags(_enriched(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage and low-clearness flags per plant-hour."""
    return _flagged(spark, data_dir).select(
        "plant", "ts", "clearsky_ghi", "clearness_index", "outage", "low_clearness", "outlier"
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled series without flagged hours, renumbered per plant."""
    kept = feat.drop_outliers(_flagged(spark, data_dir)).select("plant", "ts", *feat.SERIES_VALUES)
    return kept.withColumn("row_index", feat.tsx.row_index(KEYS))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: joined hours, hits of each outlier rule, their union and survivors."""
    counts = _flagged(spark, data_dir).groupBy("plant").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(F.col("outage")).alias("outage_rows"),
        F.count_if(F.col("low_clearness")).alias("low_clearness_rows"),
        F.count_if(F.col("outlier")).alias("outlier_rows"),
    )
    return counts.withColumn("surviving_rows", F.col("joined_rows") - F.col("outlier_rows"))


# Seasonal profile -----------------------------------------------------------


def _filled_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_calendar(_filled(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean, median and quartiles of power per plant, season and hour."""
    return feat.seasonal_profile(_filled_calendar(spark, data_dir))


def approx_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean and sketch-based quartiles per plant, season and hour."""
    return feat.seasonal_profile(_filled_calendar(spark, data_dir), exact=False)


def growing_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal profile put together from one sketch per month, as a table that grows would do it."""
    return feat.profile_from_sketches(feat.profile_sketches(_filled_calendar(spark, data_dir)))


def join_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filled plant-hour with its seasonal-hour profile values."""
    cal = _filled_calendar(spark, data_dir)
    joined = feat.join_profile(cal, feat.seasonal_profile(cal))
    return joined.select("plant", "ts", "season", "hour", *feat.PROFILE_COLUMNS)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_split(_filled(spark, data_dir), KEYS)


def training_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal-hour profile from each plant's training rows only."""
    train = feat.add_calendar(_split(spark, data_dir).where(F.col("split") == "train"))
    return feat.seasonal_profile(train)


# Features and splits --------------------------------------------------------


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 34-feature table per plant and hour."""
    blocked = read_table(spark, data_dir, "blocked_hours")
    sites = read_table(spark, data_dir, "plant_sites")
    return feat.feature_table(build_hourly_table(spark, data_dir), sites, blocked)


def exclude_blocked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled series without the hand-listed hours."""
    blocked = read_table(spark, data_dir, "blocked_hours")
    return feat.exclude_hours(_filled(spark, data_dir), blocked).select("plant", "ts", *feat.SERIES_VALUES)


def blocked_hour_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many filled plant-hours the blocked-hour list matches."""
    blocked = read_table(spark, data_dir, "blocked_hours")
    return feat.matched_hours(_filled(spark, data_dir), blocked)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80% of each plant's rows train, the rest test."""
    return _split(spark, data_dir).select("plant", "ts", "row_index", "split")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).where(F.col("split") == "train").drop("row_index", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over each plant's training rows."""
    return splits.expanding_folds(_train(spark, data_dir), KEYS).select("plant", "fold", "ts", "role")


def daytime_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """5% of each plant's largest training power."""
    return splits.daytime_threshold(_train(spark, data_dir), KEYS)


def model_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, target, log target, split and the 34 features."""
    table = splits.chronological_split(build_features(spark, data_dir), KEYS)
    return table.select(
        "plant",
        "ts",
        "power_mwh",
        F.log1p(F.col("power_mwh")).alias("label"),
        "split",
        *feat.FEATURES,
    )


# Operation ------------------------------------------------------------------


def outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's outages with their span and the energy lost."""
    return plant_events.outages(build_hourly_table(spark, data_dir), seasonal_profile(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a plant lacks output or weather, before any filling."""
    (sites,) = _tables(spark, data_dir, "plant_sites")
    return plant_events.coverage_gaps(ingest_generation(spark, data_dir), ingest_weather(spark, data_dir), sites)


def monthly_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and capacity factor per month, of every plant and of all together."""
    (sites,) = _tables(spark, data_dir, "plant_sites")
    return plant_events.monthly_energy(ingest_generation(spark, data_dir), sites)


def performance_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month, the share of the energy that the measured sunlight allows."""
    (sites,) = _tables(spark, data_dir, "plant_sites")
    return plant_events.performance_ratios(build_hourly_table(spark, data_dir), sites)
