"""SQL (DuckDB dialect) stating what the charging jobs compute, where SQL can say it directly.

The clamped state-of-charge recursion and the phase rules are checked against
a sample-by-sample replay in the tests instead.
"""

DEDUPED_SAMPLES = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, seq ORDER BY received_at) AS rk FROM charge_log
),
samples AS (
  SELECT session_id, seq, charger_id, ts, time_s, voltage_v, current_a, temp_c, pwm, soc, received_at
  FROM ranked WHERE rk = 1
)"""

INGEST_CHARGE_LOG = f"WITH {DEDUPED_SAMPLES}\nSELECT * FROM samples"

ATTACH_PROFILE = f"""WITH {DEDUPED_SAMPLES},
profiles AS (SELECT DISTINCT * FROM charge_sessions)
SELECT s.session_id,
       coalesce(p.target_soc, 1.0) AS target_soc,
       coalesce(p.max_current_a, 1.1) AS max_current_a,
       coalesce(p.capacity_ah, 2.2) AS capacity_ah,
       CAST(coalesce(p.start_seq, 0) AS BIGINT) AS start_seq,
       p.session_id IS NOT NULL AS has_profile
FROM (SELECT DISTINCT session_id FROM samples) s LEFT JOIN profiles p USING (session_id)"""

# Open-circuit voltage knots, in volts and state of charge, as in the battery module.
SOC_FROM_OCV = f"""WITH {DEDUPED_SAMPLES}
SELECT session_id, seq, voltage_v,
  CASE WHEN voltage_v IS NULL THEN NULL
       WHEN voltage_v >= 4.20 THEN 1.0
       WHEN voltage_v <= 3.60 THEN 0.0
       WHEN voltage_v < 3.75 THEN 0.0 + (voltage_v - 3.60) * (0.2 - 0.0) / (3.75 - 3.60)
       WHEN voltage_v < 3.85 THEN 0.2 + (voltage_v - 3.75) * (0.4 - 0.2) / (3.85 - 3.75)
       WHEN voltage_v < 3.98 THEN 0.4 + (voltage_v - 3.85) * (0.6 - 0.4) / (3.98 - 3.85)
       WHEN voltage_v < 4.08 THEN 0.6 + (voltage_v - 3.98) * (0.8 - 0.6) / (4.08 - 3.98)
       WHEN voltage_v < 4.15 THEN 0.8 + (voltage_v - 4.08) * (0.9 - 0.8) / (4.15 - 4.08)
       ELSE 0.9 + (voltage_v - 4.15) * (1.0 - 0.9) / (4.20 - 4.15) END AS ocv_soc
FROM samples"""

SAMPLE_INTERVAL = f"""WITH {DEDUPED_SAMPLES},
stepped AS (
  SELECT session_id, seq, time_s, time_s - lag(time_s) OVER (PARTITION BY session_id ORDER BY seq) AS raw_dt
  FROM samples
)
SELECT session_id, seq, time_s, CASE WHEN raw_dt <= 0 THEN 0.01 ELSE raw_dt END AS dt FROM stepped"""

PERIODIC_SNAPSHOT_KEYS = f"""WITH {DEDUPED_SAMPLES}
SELECT session_id, CAST(floor(time_s / 60) AS BIGINT) AS minute, min(seq) AS seq
FROM samples GROUP BY session_id, floor(time_s / 60)"""


# One sample per session and UTC minute of ts: the lowest seq's values.
STREAM_SNAPSHOT = """
SELECT session_id,
       date_trunc('minute', ts) AS window_start,
       min(seq) AS seq,
       arg_min(ts, seq) AS ts,
       arg_min(voltage_v, seq) AS voltage_v,
       arg_min(current_a, seq) AS current_a,
       arg_min(temp_c, seq) AS temp_c,
       arg_min(pwm, seq) AS pwm
FROM charge_log
GROUP BY 1, 2
"""
