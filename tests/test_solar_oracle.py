"""Solar jobs against their SQL statements at the small and medium scales."""

from __future__ import annotations

import pytest

from solvolt.plans import reports, solar
from solvolt.plans import solar_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("ingest_generation", solar.ingest_generation, sql.INGEST_GENERATION, ["plant", "ts"]),
    ("ingest_weather", solar.ingest_weather, sql.INGEST_WEATHER, ["station_id", "ts"]),
    ("unpivot_hours", solar.unpivot_hours, sql.UNPIVOT_HOURS, ["src_file", "plant", "day", "hour", "power_mwh"]),
    ("distinct_plants", solar.distinct_plants, sql.DISTINCT_PLANTS, ["src_file", "plant"]),
    ("generation_file_report", solar.generation_file_report, sql.GENERATION_FILE_REPORT, ["src_file"]),
    ("build_hourly_table", solar.build_hourly_table, sql.BUILD_HOURLY_TABLE, ["plant", "ts"]),
    ("forward_fill", solar.forward_fill, sql.FORWARD_FILL, ["plant", "ts"]),
    ("calendar_features", solar.calendar_features, sql.CALENDAR_FEATURES, ["plant", "ts"]),
    ("seasonal_profile", solar.seasonal_profile, sql.SEASONAL_PROFILE, ["plant", "season", "hour"]),
    ("training_seasonal_profile", solar.training_seasonal_profile, sql.TRAINING_SEASONAL_PROFILE, ["plant", "season", "hour"]),
    ("join_seasonal_profile", solar.join_seasonal_profile, sql.JOIN_SEASONAL_PROFILE, ["plant", "ts"]),
    ("hourly_lags", solar.hourly_lags, sql.HOURLY_LAGS, ["plant", "ts"]),
    ("daily_lags", solar.daily_lags, sql.DAILY_LAGS, ["plant", "ts"]),
    ("rolling_means", solar.rolling_means, sql.ROLLING_MEANS, ["plant", "ts"]),
    ("irradiance_volatility", solar.irradiance_volatility, sql.IRRADIANCE_VOLATILITY, ["plant", "ts"]),
    ("exclude_blocked_hours", solar.exclude_blocked_hours, sql.EXCLUDE_BLOCKED_HOURS, ["plant", "ts"]),
    ("chronological_split", solar.chronological_split, sql.CHRONOLOGICAL_SPLIT, ["plant", "ts"]),
    ("expanding_folds", solar.expanding_folds, sql.EXPANDING_FOLDS, ["plant", "fold", "ts"]),
    ("daytime_threshold", solar.daytime_threshold, sql.DAYTIME_THRESHOLD, ["plant"]),
    ("persistence_predictions", reports.persistence_predictions, sql.PERSISTENCE_PREDICTIONS, ["plant", "ts"]),
    ("masked_mape", reports.masked_mape, sql.MASKED_MAPE, ["plant"]),
    ("r2_score", reports.r2_score, sql.R2_SCORE, ["plant"]),
    ("error_metrics", reports.error_metrics, sql.ERROR_METRICS, ["plant", "metric"]),
    ("hourly_profile", reports.hourly_profile, sql.HOURLY_PROFILE, ["plant", "hour"]),
    ("hour_weekday_pivot", reports.hour_weekday_pivot, sql.HOUR_WEEKDAY_PIVOT, ["plant", "hour"]),
    ("monthly_error_metrics", reports.monthly_error_metrics, sql.MONTHLY_ERROR_METRICS, ["plant", "month"]),
    ("chunk_error_metrics", reports.chunk_error_metrics, sql.CHUNK_ERROR_METRICS, ["plant", "chunk"]),
    ("trend_fit", reports.trend_fit, sql.TREND_FIT, ["plant"]),
    ("trend_points", reports.trend_points, sql.TREND_POINTS, ["plant", "point"]),
    ("outage_events", solar.outage_events, sql.OUTAGE_EVENTS, ["plant", "start_ts"]),
    ("coverage_gaps", solar.coverage_gaps, sql.COVERAGE_GAPS, ["plant", "start_ts"]),
    ("monthly_energy_report", solar.monthly_energy_report, sql.MONTHLY_ENERGY_REPORT, ["plant", "month"]),
    ("worst_predictions", reports.worst_predictions, sql.WORST_PREDICTIONS, ["plant", "rank"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf_medium, name, job, query, keys):
    assert_same(job(spark, sf_medium), duck(query, sf_medium), keys, rel=1e-9, abs_=1e-9)
