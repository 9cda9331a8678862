"""SQL (DuckDB dialect) stating what the solar jobs compute.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. Shared steps are common table expressions composed below.
"""

# Unicode whitespace as Python's str.strip() sees it, for RE2.
_WS = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"

CLASSIFIED_ROWS = rf"""
classified AS (
  SELECT g.*,
         regexp_replace(g.plant, '^{_WS}+|{_WS}+$', '', 'g') AS plant_label,
         CASE WHEN regexp_full_match(g.day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(g.day, '%Y-%m-%d') AS DATE) END AS day_date,
         regexp_extract(g.src_file, '([^/]*)$', 1) AS base
  FROM gen_daily g
),
labelled AS (
  SELECT c.*, (s.plant IS NOT NULL) AS known
  FROM classified c LEFT JOIN (SELECT DISTINCT plant FROM plant_sites) s ON c.plant_label = s.plant
)"""

_UNPIVOT_DAILY = " UNION ALL\n".join(
    f"  SELECT plant_label AS plant, CAST(day_date AS TIMESTAMP) + INTERVAL {k} HOUR AS ts, h{k} AS power_mwh, src_file FROM daily"
    for k in range(1, 25)
)

HOURLY_GENERATION = rf"""
{CLASSIFIED_ROWS},
kept AS (SELECT * FROM labelled WHERE known AND day_date IS NOT NULL),
ranked AS (
  SELECT *, max(base) OVER (PARTITION BY plant_label, day_date) AS top_base FROM kept
),
winners AS (SELECT * FROM ranked WHERE base = top_base),
daily AS (
  SELECT plant_label, day_date, max(src_file) AS src_file,
{",".join(f" max(h{k}) AS h{k}" for k in range(1, 25))}
  FROM winners GROUP BY plant_label, day_date
),
generation AS (
{_UNPIVOT_DAILY}
)"""

HOURLY_WEATHER = r"""
weather_ranked AS (
  SELECT *, date_trunc('minute', ts) AS ts_min,
         row_number() OVER (PARTITION BY station_id, date_trunc('minute', ts)
                            ORDER BY regexp_extract(src_file, '([^/]*)$', 1) DESC, ts DESC, src_file DESC) AS rk
  FROM weather_obs
),
weather AS (
  SELECT station_id, ts_min AS ts, temp_c, humidity_pct, cloud_tenths, irradiance_mj, sunshine_hr, src_file
  FROM weather_ranked WHERE rk = 1
)"""

HOURLY_SERIES = rf"""
{HOURLY_GENERATION},
{HOURLY_WEATHER},
hourly AS (
  SELECT g.plant, g.ts, g.power_mwh, w.temp_c, w.humidity_pct, w.cloud_tenths, w.irradiance_mj, w.sunshine_hr,
         CAST(row_number() OVER (PARTITION BY g.plant ORDER BY g.ts) - 1 AS BIGINT) AS row_index
  FROM generation g
  JOIN plant_sites s ON s.plant = g.plant
  JOIN weather w ON w.station_id = s.station_id AND w.ts = g.ts
)"""

_FILL = ",\n".join(
    f"    coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS {c}"
    for c in ["power_mwh", "temp_c", "humidity_pct", "cloud_tenths", "irradiance_mj", "sunshine_hr"]
)

FILLED_SERIES = rf"""
{HOURLY_SERIES},
filled AS (
  SELECT plant, ts,
{_FILL}
  FROM hourly
),
filled_cal AS (
  SELECT *, CAST(hour(ts) AS BIGINT) AS hour, CAST(month(ts) AS BIGINT) AS month,
         CAST(floor((month(ts) % 12 + 3) / 3) AS BIGINT) AS season
  FROM filled
),
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY plant ORDER BY ts) - 1 AS BIGINT) AS row_index,
         count(*) OVER (PARTITION BY plant) AS n
  FROM filled
),
split_labelled AS (
  SELECT *, CASE WHEN row_index < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM split
),
thresholds AS (
  SELECT plant, max(power_mwh) AS max_train_power, max(power_mwh) * 0.05 AS threshold
  FROM split_labelled WHERE split = 'train' GROUP BY plant
),
lagged AS (
  SELECT *, lag(power_mwh, 24) OVER (PARTITION BY plant ORDER BY ts) AS power_lag_24h FROM split_labelled
),
preds AS (
  SELECT plant, ts, power_mwh AS actual, power_lag_24h AS predicted,
         power_mwh - power_lag_24h AS error, abs(power_mwh - power_lag_24h) AS abs_error
  FROM lagged WHERE split = 'test' AND power_lag_24h IS NOT NULL
)"""

INGEST_GENERATION = f"WITH {HOURLY_GENERATION}\nSELECT plant, ts, power_mwh, src_file FROM generation"

INGEST_WEATHER = f"WITH {HOURLY_WEATHER}\nSELECT * FROM weather"

BUILD_HOURLY_TABLE = f"WITH {HOURLY_SERIES}\nSELECT * FROM hourly"

FORWARD_FILL = f"WITH {FILLED_SERIES}\nSELECT * FROM filled"

UNPIVOT_HOURS = " UNION ALL\n".join(
    f"""SELECT src_file, plant, day, CAST({k} AS BIGINT) AS hour,
       CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS TIMESTAMP) + INTERVAL {k} HOUR END AS ts,
       h{k} AS power_mwh FROM gen_daily"""
    for k in range(1, 25)
)

DISTINCT_PLANTS = f"""WITH {CLASSIFIED_ROWS}
SELECT src_file, plant_label AS plant, count(*) AS rows, bool_or(known) AS known
FROM labelled GROUP BY src_file, plant_label"""

GENERATION_FILE_REPORT = f"""WITH {CLASSIFIED_ROWS}
SELECT src_file, count(*) AS rows, count(DISTINCT plant_label) AS labels,
       count(*) FILTER (WHERE known AND day_date IS NOT NULL) AS kept_rows,
       count(*) FILTER (WHERE known AND day_date IS NULL) AS bad_day_rows,
       CASE WHEN count(*) FILTER (WHERE known AND day_date IS NOT NULL) > 0 THEN 'loaded' ELSE 'no_known_plant' END AS status
FROM labelled GROUP BY src_file"""

CALENDAR_FEATURES = f"""WITH {HOURLY_SERIES}
SELECT plant, ts, CAST(hour(ts) AS BIGINT) AS hour, CAST(isodow(ts) - 1 AS BIGINT) AS dayofweek,
       CAST(month(ts) AS BIGINT) AS month, CAST(floor((month(ts) % 12 + 3) / 3) AS BIGINT) AS season,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos
FROM hourly"""

SEASONAL_PROFILE = f"""WITH {FILLED_SERIES}
SELECT plant, season, hour, avg(power_mwh) AS seasonal_hourly_mean,
       quantile_cont(power_mwh, 0.5) AS seasonal_hourly_median,
       quantile_cont(power_mwh, 0.25) AS seasonal_hourly_q25,
       quantile_cont(power_mwh, 0.75) AS seasonal_hourly_q75
FROM filled_cal GROUP BY plant, season, hour"""

TRAINING_SEASONAL_PROFILE = f"""WITH {FILLED_SERIES},
train_cal AS (
  SELECT *, CAST(hour(ts) AS BIGINT) AS hour,
         CAST(floor((month(ts) % 12 + 3) / 3) AS BIGINT) AS season
  FROM split_labelled WHERE split = 'train'
)
SELECT plant, season, hour, avg(power_mwh) AS seasonal_hourly_mean,
       quantile_cont(power_mwh, 0.5) AS seasonal_hourly_median,
       quantile_cont(power_mwh, 0.25) AS seasonal_hourly_q25,
       quantile_cont(power_mwh, 0.75) AS seasonal_hourly_q75
FROM train_cal GROUP BY plant, season, hour"""

JOIN_SEASONAL_PROFILE = f"""WITH {FILLED_SERIES},
profile AS (
  SELECT plant, season, hour, avg(power_mwh) AS seasonal_hourly_mean,
         quantile_cont(power_mwh, 0.5) AS seasonal_hourly_median,
         quantile_cont(power_mwh, 0.25) AS seasonal_hourly_q25,
         quantile_cont(power_mwh, 0.75) AS seasonal_hourly_q75
  FROM filled_cal GROUP BY plant, season, hour
)
SELECT f.plant, f.ts, f.season, f.hour, p.seasonal_hourly_mean, p.seasonal_hourly_median,
       p.seasonal_hourly_q25, p.seasonal_hourly_q75
FROM filled_cal f LEFT JOIN profile p USING (plant, season, hour)"""

_W = "OVER (PARTITION BY plant ORDER BY ts)"

HOURLY_LAGS = f"""WITH {FILLED_SERIES}
SELECT plant, ts, {", ".join(f"lag(power_mwh, {k}) {_W} AS power_lag_{k}h" for k in range(1, 7))}
FROM filled"""

DAILY_LAGS = f"""WITH {FILLED_SERIES}
SELECT plant, ts, {", ".join(f"lag(power_mwh, {k}) {_W} AS power_lag_{k}h" for k in (24, 48, 72, 96, 120, 144, 168))}
FROM filled"""

ROLLING_MEANS = f"""WITH {FILLED_SERIES}
SELECT plant, ts,
  avg(temp_c) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS temp_roll_mean_3h,
  avg(humidity_pct) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS humidity_roll_mean_3h,
  avg(cloud_tenths) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cloud_roll_mean_3h,
  avg(power_mwh) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS power_roll_mean_3h
FROM filled"""

IRRADIANCE_VOLATILITY = f"""WITH {FILLED_SERIES}
SELECT plant, ts,
  CASE WHEN count(irradiance_mj) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN stddev_samp(irradiance_mj) OVER (PARTITION BY plant ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
  END AS irradiance_volatility_3h
FROM filled"""

CHRONOLOGICAL_SPLIT = f"WITH {FILLED_SERIES}\nSELECT plant, ts, row_index, split FROM split_labelled"

EXPANDING_FOLDS = f"""WITH {FILLED_SERIES},
train AS (
  SELECT plant, ts, CAST(row_number() OVER (PARTITION BY plant ORDER BY ts) - 1 AS BIGINT) AS pos,
         count(*) OVER (PARTITION BY plant) AS m
  FROM split_labelled WHERE split = 'train'
),
folds AS (SELECT *, m // 6 AS size, f.fold FROM train, (SELECT CAST(range AS BIGINT) AS fold FROM range(5)) f)
SELECT plant, fold, ts,
       CASE WHEN pos < m - (5 - fold) * size THEN 'train' ELSE 'validate' END AS role
FROM folds
WHERE size > 0 AND pos < m - (5 - fold) * size + size"""

DAYTIME_THRESHOLD = f"WITH {FILLED_SERIES}\nSELECT * FROM thresholds"

PERSISTENCE_PREDICTIONS = f"WITH {FILLED_SERIES}\nSELECT * FROM preds"

MASKED_MAPE = f"""WITH {FILLED_SERIES}
SELECT p.plant, count(*) FILTER (WHERE p.actual > t.threshold) AS scored_rows,
       coalesce(avg(abs(p.actual - p.predicted) / abs(p.actual)) FILTER (WHERE p.actual > t.threshold), 0.0) AS masked_mape
FROM preds p LEFT JOIN thresholds t USING (plant) GROUP BY p.plant"""

R2_SCORE = f"""WITH {FILLED_SERIES}
SELECT plant, count(*) AS rows,
       CASE WHEN var_pop(actual) * count(actual) > 0
            THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(actual)) END AS r2
FROM preds GROUP BY plant"""

ERROR_METRICS = f"""WITH {FILLED_SERIES},
wide AS (
  SELECT plant, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
         100 * avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
  FROM preds GROUP BY plant
)
SELECT plant, 'MAE' AS metric, mae AS value FROM wide
UNION ALL SELECT plant, 'RMSE', rmse FROM wide
UNION ALL SELECT plant, 'MAPE', mape FROM wide"""

HOURLY_PROFILE = f"""WITH {FILLED_SERIES}
SELECT plant, CAST(hour(ts) AS BIGINT) AS hour, count(*) AS rows, avg(actual) AS mean_actual,
       avg(predicted) AS mean_predicted
FROM preds GROUP BY plant, hour(ts)"""

HOUR_WEEKDAY_PIVOT = f"""WITH {FILLED_SERIES}
SELECT plant, CAST(hour(ts) AS BIGINT) AS hour,
{", ".join(f"avg(actual) FILTER (WHERE isodow(ts) - 1 = {d}) AS wd{d}" for d in range(7))}
FROM preds GROUP BY plant, hour(ts)"""

MONTHLY_ERROR_METRICS = f"""WITH {FILLED_SERIES}
SELECT plant, strftime(ts, '%Y-%m') AS month, count(*) AS rows, avg(abs_error) AS mae,
       sqrt(avg(error ^ 2)) AS rmse
FROM preds GROUP BY plant, strftime(ts, '%Y-%m') HAVING count(*) >= 10"""

CHUNK_ERROR_METRICS = f"""WITH {FILLED_SERIES},
chunked AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY plant ORDER BY ts) - 1) // 1440 AS BIGINT) AS chunk FROM preds
)
SELECT plant, chunk, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, avg(abs_error) AS mae
FROM chunked GROUP BY plant, chunk HAVING count(*) >= 10"""

TREND_FIT = f"""WITH {FILLED_SERIES}
SELECT plant,
       CASE WHEN var_pop(actual) > 0 THEN regr_slope(predicted, actual) END AS slope,
       CASE WHEN var_pop(actual) > 0 THEN regr_intercept(predicted, actual) END AS intercept
FROM preds GROUP BY plant"""

TREND_POINTS = f"""WITH {FILLED_SERIES},
fit AS (
  SELECT plant, regr_slope(predicted, actual) AS slope, regr_intercept(predicted, actual) AS intercept,
         greatest(max(actual), max(predicted)) AS top
  FROM preds GROUP BY plant HAVING var_pop(actual) > 0
)
SELECT plant, CAST(j.point AS BIGINT) AS point, j.point * top / 99.0 AS x,
       slope * (j.point * top / 99.0) + intercept AS y
FROM fit, (SELECT range AS point FROM range(100)) j"""

WORST_PREDICTIONS = f"""WITH {FILLED_SERIES},
worst_ranked AS (
  SELECT p.*, f.temp_c, f.humidity_pct, f.cloud_tenths, f.irradiance_mj, f.sunshine_hr,
         CAST(row_number() OVER (PARTITION BY p.plant ORDER BY p.abs_error DESC, p.ts) AS BIGINT) AS rank
  FROM preds p JOIN filled f USING (plant, ts)
)
SELECT plant, rank, ts, actual, predicted, error, abs_error, temp_c, humidity_pct, cloud_tenths,
       irradiance_mj, sunshine_hr
FROM worst_ranked WHERE rank <= 50"""

EXCLUDE_BLOCKED_HOURS = f"""WITH {FILLED_SERIES}
SELECT * FROM filled WHERE ts NOT IN (SELECT ts FROM blocked_hours WHERE ts IS NOT NULL)"""

# An outage is known by the last hour before it in which the plant produced.
OUTAGE_EVENTS = f"""WITH hourly AS ({BUILD_HOURLY_TABLE}),
profile AS ({SEASONAL_PROFILE}),
silent AS (
  SELECT h.plant, h.ts, (month(h.ts) % 12 + 3) // 3 AS season, hour(h.ts) AS hour,
         (SELECT max(p.ts) FROM hourly p WHERE p.plant = h.plant AND p.ts < h.ts AND p.power_mwh > 0) AS produced_at
  FROM hourly h WHERE h.power_mwh <= 0 AND h.irradiance_mj > 0.72
)
SELECT plant, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS outage_hours, sum(seasonal_hourly_median) AS lost_mwh
FROM silent LEFT JOIN profile USING (plant, season, hour) GROUP BY plant, produced_at"""

COVERAGE_GAPS = f"""WITH generation AS ({INGEST_GENERATION}), weather AS ({INGEST_WEATHER}),
hours AS (SELECT plant, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM generation GROUP BY plant),
flags AS (
  SELECT h.plant, h.ts, g.power_mwh IS NULL AS generation_missing, w.station_id IS NULL AS weather_missing
  FROM hours h JOIN plant_sites s USING (plant)
  LEFT JOIN generation g ON g.plant = h.plant AND g.ts = h.ts LEFT JOIN weather w ON w.station_id = s.station_id AND w.ts = h.ts
),
changes AS (
  SELECT *, (generation_missing, weather_missing) IS DISTINCT FROM lag((generation_missing, weather_missing)) OVER (PARTITION BY plant ORDER BY ts) AS begins
  FROM flags
),
runs AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY plant ORDER BY ts) AS run FROM changes)
SELECT plant, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, any_value(generation_missing) AS generation_missing, any_value(weather_missing) AS weather_missing
FROM runs WHERE generation_missing OR weather_missing GROUP BY plant, run"""

MONTHLY_ENERGY_REPORT = f"""WITH generation AS ({INGEST_GENERATION}),
hours AS (SELECT plant, strftime(ts - INTERVAL 1 HOUR, '%Y-%m') AS month, power_mwh, CASE WHEN power_mwh IS NOT NULL THEN capacity_mw END AS capacity FROM generation JOIN plant_sites USING (plant))
SELECT plant, month, sum(power_mwh) AS energy_mwh, count(power_mwh) AS measured_hours, sum(power_mwh) / nullif(sum(capacity), 0) AS capacity_factor
FROM hours GROUP BY GROUPING SETS ((plant, month), (month))"""
