"""DuckDB statements that state what the feed jobs return.

They are written independently of the Spark code (whole-series windows, no
day partitioning) and serve as its test: ``tests/`` runs both over the same
Parquet tables, registered as views under their table names.
"""

from __future__ import annotations


def local_day_sql(ts: str) -> str:
    """Local (UTC-10) day of an instant, midnight closing the day before."""
    return f"(DATE '1970-01-01' + CAST(floor((epoch({ts}) - 36001) / 86400) AS INTEGER))"


def _series(prefix: str, kept: str, value: str, counter: bool) -> str:
    """Steps, modal interval and ungated day rows of one kept series CTE."""
    inc = (
        f"CASE WHEN prev_time IS NULL THEN NULL WHEN epoch(obs_time) - epoch(prev_time) > 86400 THEN NULL "
        f"WHEN {value} - prev_value < 0 THEN NULL ELSE {value} - prev_value END"
        if counter
        else value
    )
    return f"""
{prefix}_steps AS (
  SELECT *, {inc} AS amount, CAST(epoch(obs_time) - epoch(prev_time) AS BIGINT) AS gap_s
  FROM (SELECT *, lag(obs_time) OVER w AS prev_time, lag({value}) OVER w AS prev_value
        FROM {kept} WINDOW w AS (PARTITION BY source_id ORDER BY obs_time))
),
{prefix}_gapn AS (
  SELECT source_id, obs_date, gap_s, count(*) AS n, min(obs_time) AS first_t
  FROM {prefix}_steps WHERE gap_s IS NOT NULL GROUP BY source_id, obs_date, gap_s
),
{prefix}_mode AS (
  SELECT source_id, obs_date, gap_s AS interval_s, n, n_gaps FROM (
    SELECT *, sum(n) OVER (PARTITION BY source_id, obs_date) AS n_gaps,
           row_number() OVER (PARTITION BY source_id, obs_date ORDER BY n DESC, first_t) AS rn
    FROM {prefix}_gapn) WHERE rn = 1
),
{prefix}_days AS (
  SELECT d.*, m.interval_s, d.n_readings * m.interval_s / 86400.0 AS coverage
  FROM (SELECT source_id, obs_date, count(*) AS n_readings, coalesce(sum(amount), 0.0) AS rf_mm,
               min(nws_sid) AS nws_sid, min(used_var) AS used_var
        FROM {prefix}_steps GROUP BY source_id, obs_date) d
  LEFT JOIN {prefix}_mode m USING (source_id, obs_date)
)"""


HADS_ROWS_SQL = f"""
hads_rows AS (
  SELECT sta_id AS source_id, nws_sid, obs_time, received_at, value * 25.4 AS mm
  FROM hads_feed
  WHERE trim(var) = 'PC' AND (random IS NULL OR trim(random) = '') AND value IS NOT NULL
),
hads_kept AS (
  SELECT source_id, nws_sid, obs_time, mm, NULL::VARCHAR AS used_var, {local_day_sql('obs_time')} AS obs_date
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, obs_time ORDER BY received_at, mm, nws_sid) AS rn
        FROM hads_rows) WHERE rn = 1
),{_series('hads', 'hads_kept', 'mm', True)}"""

MESONET_ROWS_SQL = f"""
meso_rows AS (
  SELECT station_id AS source_id, date_time AS obs_time, received_at, TRY_CAST(trim(value) AS DOUBLE) AS mm
  FROM mesonet_feed
  WHERE trim(var) = 'precip_accum_five_minute_set_1' AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
),
meso_kept AS (
  SELECT source_id, obs_time, mm, NULL::VARCHAR AS nws_sid, NULL::VARCHAR AS used_var, {local_day_sql('obs_time')} AS obs_date
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, obs_time ORDER BY received_at, mm) AS rn
        FROM meso_rows) WHERE rn = 1
),{_series('meso', 'meso_kept', 'mm', False)}"""

MADIS_ROWS_SQL = f"""
madis_rows AS (
  SELECT station_id AS source_id, varname, obs_time, value AS mm, {local_day_sql('obs_time')} AS obs_date
  FROM madis_feed WHERE varname IN ('precipAccum', 'rawPrecip') AND value IS NOT NULL
),
madis_choice AS (
  SELECT source_id, obs_date, CASE WHEN bool_or(varname = 'precipAccum') THEN 'precipAccum' ELSE 'rawPrecip' END AS used_var
  FROM madis_rows GROUP BY source_id, obs_date
),
madis_kept AS (
  SELECT r.source_id, r.obs_time, min(r.mm) AS mm, NULL::VARCHAR AS nws_sid, c.used_var, r.obs_date
  FROM madis_rows r JOIN madis_choice c ON r.source_id = c.source_id AND r.obs_date = c.obs_date AND r.varname = c.used_var
  GROUP BY r.source_id, r.obs_time, c.used_var, r.obs_date
),{_series('madis', 'madis_kept', 'mm', True)}"""

NWS_DAYS_SQL = """
nws_days AS (
  SELECT CASE WHEN nwsli IN ('HJR', 'HKO', 'HLI', 'HMK', 'HNL', 'HNY', 'HOG', 'HTO') THEN 'P' || nwsli ELSE nwsli END AS nwsli,
         nws_name, obs_date, rf_mm, hour_count
  FROM (SELECT nwsli, nws_name, obs_date, sum(prec_mm_1hr) AS rf_mm, count(*) AS hour_count
        FROM nws_hourly
        WHERE nwsli IS NOT NULL AND nws_name IS NOT NULL AND obs_date IS NOT NULL
          AND hour_ending IS NOT NULL AND prec_mm_1hr IS NOT NULL
        GROUP BY nwsli, nws_name, obs_date)
  WHERE hour_count >= 23
)"""

SCAN_DAYS_SQL = """
scan_days AS (
  SELECT scan_id, obs_date, min(rf_mm) AS rf_mm FROM scan_daily WHERE rf_mm IS NOT NULL GROUP BY scan_id, obs_date
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n" + body


HADS_DAILY_TOTALS_SQL = with_ctes(
    HADS_ROWS_SQL,
    body="""SELECT source_id AS sta_id, nws_sid, obs_date, n_readings, interval_s, coverage, rf_mm
FROM hads_days WHERE n_readings >= 23 AND coverage >= 0.95""",
)

MESONET_DAILY_TOTALS_SQL = with_ctes(
    MESONET_ROWS_SQL,
    body="""SELECT source_id AS station_id, obs_date, n_readings, interval_s, coverage, rf_mm
FROM meso_days WHERE coverage >= 0.95""",
)

RAIN_EVENTS_SQL = with_ctes(
    MESONET_ROWS_SQL,
    """wet AS (SELECT source_id, timezone('UTC', obs_time) AS t, mm FROM meso_kept WHERE mm > 0),
numbered AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY source_id ORDER BY t) AS event FROM (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY source_id ORDER BY t) >= INTERVAL 6 HOUR, true) AS fresh FROM wet)
),
hours AS (
  SELECT a.source_id, a.event, a.t, sum(b.mm) AS mm FROM numbered a
  JOIN numbered b ON b.source_id = a.source_id AND b.event = a.event AND b.t <= a.t AND b.t > a.t - INTERVAL 1 HOUR
  GROUP BY ALL
)""",
    body="""SELECT n.source_id AS station_id, min(n.t) - INTERVAL 5 MINUTE AS start_time, max(n.t) AS end_time, count(*) AS n_wet,
  sum(n.mm) AS rf_mm, max(h.mm) AS peak_hour_mm
FROM numbered n JOIN hours h USING (source_id, event, t) GROUP BY n.source_id, n.event""",
)

MADIS_DAILY_TOTALS_SQL = with_ctes(
    MADIS_ROWS_SQL,
    body="""SELECT source_id AS station_id, obs_date, used_var, n_readings, interval_s, coverage, rf_mm
FROM madis_days WHERE n_readings >= 23 AND coverage >= 0.95""",
)

NWS_DAILY_TOTALS_SQL = with_ctes(NWS_DAYS_SQL, body="SELECT nwsli, nws_name, obs_date, rf_mm, hour_count FROM nws_days")

SCAN_DAILY_TOTALS_SQL = with_ctes(SCAN_DAYS_SQL, body="SELECT scan_id, obs_date, rf_mm FROM scan_days")

HADS_HOURLY_TOTALS_SQL = with_ctes(
    HADS_ROWS_SQL,
    body="""SELECT source_id AS sta_id,
       date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(CAST(epoch(obs_time) - 36001 AS BIGINT))) AS hour_start,
       count(*) AS n_readings, coalesce(sum(amount), 0.0) AS rf_mm
FROM hads_steps GROUP BY 1, 2""",
)

COUNTER_INCREMENTS_SQL = with_ctes(
    HADS_ROWS_SQL,
    body="""SELECT source_id AS sta_id, timezone('UTC', obs_time) AS obs_time, obs_date, mm, prev_value AS prev_mm,
       amount AS increment_mm,
       CASE WHEN prev_time IS NULL THEN 'first' WHEN gap_s > 86400 THEN 'gap'
            WHEN mm - prev_value < 0 THEN 'reset' ELSE 'ok' END AS status
FROM hads_steps""",
)

READING_MODAL_INTERVAL_SQL = with_ctes(
    HADS_ROWS_SQL,
    MESONET_ROWS_SQL,
    MADIS_ROWS_SQL,
    body="""SELECT 'hads' AS provider, source_id, obs_date, interval_s, n_gaps, n / n_gaps AS share FROM hads_mode
UNION ALL SELECT 'synoptic', source_id, obs_date, interval_s, n_gaps, n / n_gaps FROM meso_mode
UNION ALL SELECT 'madis', source_id, obs_date, interval_s, n_gaps, n / n_gaps FROM madis_mode""",
)

PROVIDER_DAY_COVERAGE_SQL = with_ctes(
    HADS_ROWS_SQL,
    MESONET_ROWS_SQL,
    MADIS_ROWS_SQL,
    body="""SELECT provider, obs_date, count(*) AS n_station_days,
       count(*) FILTER (WHERE coalesce(coverage, 0) >= 0.95 AND (min_n IS NULL OR n_readings >= min_n)) AS n_pass,
       count(*) FILTER (WHERE min_n IS NOT NULL AND n_readings < min_n) AS n_fail_count,
       count(*) FILTER (WHERE (min_n IS NULL OR n_readings >= min_n) AND coalesce(coverage, 0) < 0.95) AS n_fail_coverage,
       avg(coverage) AS mean_coverage
FROM (SELECT 'hads' AS provider, 23 AS min_n, * FROM hads_days
      UNION ALL BY NAME SELECT 'synoptic' AS provider, NULL::INTEGER AS min_n, * FROM meso_days
      UNION ALL BY NAME SELECT 'madis' AS provider, 23 AS min_n, * FROM madis_days)
GROUP BY provider, obs_date""",
)

LATE_RERUN_DAYS_SQL = with_ctes(
    HADS_ROWS_SQL,
    MESONET_ROWS_SQL,
    body=f"""SELECT provider, obs_date, count(*) AS n_late, count(DISTINCT source_id) AS n_stations,
       max(delay_s) AS max_delay_s
FROM (SELECT provider, source_id, obs_date,
             CAST(epoch(received_at) - ((obs_date - DATE '1970-01-01') + 1) * 86400 - 36000 AS BIGINT) AS delay_s
      FROM (SELECT 'hads' AS provider, source_id, received_at, {local_day_sql('obs_time')} AS obs_date FROM hads_rows
            UNION ALL SELECT 'synoptic', source_id, received_at, {local_day_sql('obs_time')} FROM meso_rows))
WHERE delay_s > 86400
GROUP BY provider, obs_date""",
)

DEDUPE_FEED_READINGS_SQL = """
WITH rows AS (
  SELECT 'hads' AS provider, sta_id AS source_id, trim(var) AS var, obs_time, CAST(value AS VARCHAR) AS value, received_at
  FROM hads_feed
  UNION ALL
  SELECT 'synoptic', station_id, trim(var), date_time, trim(value), received_at FROM mesonet_feed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, source_id, var, obs_time ORDER BY received_at, value NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY provider, source_id, var, obs_time) AS copies,
         count(DISTINCT coalesce(value, '<null>')) OVER (PARTITION BY provider, source_id, var, obs_time) AS n_values
  FROM rows
)
SELECT provider, source_id, var, timezone('UTC', obs_time) AS obs_time, value, timezone('UTC', received_at) AS received_at,
       copies, n_values > 1 AS differing
FROM ranked WHERE rn = 1"""

FEED_VALIDATION_REPORT_SQL = f"""
WITH hads AS (
  SELECT 'hads' AS provider, {local_day_sql('obs_time')} AS obs_date,
    CASE WHEN trim(var) <> 'PC' THEN 'other_variable'
         WHEN NOT (random IS NULL OR trim(random) = '') THEN 'flagged'
         WHEN value IS NULL THEN 'null_value' END AS pre, sta_id AS k1, obs_time AS k2, received_at, value AS v
  FROM hads_feed
),
meso AS (
  SELECT 'synoptic', {local_day_sql('date_time')},
    CASE WHEN trim(var) <> 'precip_accum_five_minute_set_1' THEN 'other_variable'
         WHEN TRY_CAST(trim(value) AS DOUBLE) IS NULL THEN 'null_value' END, station_id, date_time, received_at,
    TRY_CAST(trim(value) AS DOUBLE)
  FROM mesonet_feed
),
madis AS (
  SELECT 'madis', {local_day_sql('obs_time')},
    CASE WHEN varname NOT IN ('precipAccum', 'rawPrecip') THEN 'other_variable'
         WHEN value IS NULL THEN 'null_value' END, station_id || '|' || varname, obs_time, NULL::TIMESTAMPTZ, value
  FROM madis_feed
),
nws AS (
  SELECT 'nws', obs_date, CASE WHEN prec_mm_1hr IS NULL THEN 'null_value' END,
    nwsli, CAST(obs_date AS TIMESTAMPTZ) + to_hours(hour_ending), NULL::TIMESTAMPTZ, prec_mm_1hr
  FROM nws_hourly
),
scan AS (
  SELECT 'scan', obs_date, CASE WHEN rf_mm IS NULL THEN 'null_value' END, scan_id, CAST(obs_date AS TIMESTAMPTZ),
    NULL::TIMESTAMPTZ, rf_mm
  FROM scan_daily
),
rows AS (SELECT * FROM hads UNION ALL SELECT * FROM meso UNION ALL SELECT * FROM madis UNION ALL SELECT * FROM nws
         UNION ALL SELECT * FROM scan),
classified AS (
  SELECT provider, obs_date,
    CASE WHEN pre IS NOT NULL THEN pre
         WHEN row_number() OVER (PARTITION BY provider, pre, k1, k2 ORDER BY received_at, v) > 1 THEN 'duplicate'
         ELSE 'ok' END AS reason
  FROM rows
)
SELECT provider, obs_date, reason, count(*) AS n_rows FROM classified GROUP BY provider, obs_date, reason"""
