"""DuckDB statements stating what the network jobs return (tests compare against them)."""

from __future__ import annotations

from pluvio.plans.feed_sql import (
    HADS_ROWS_SQL,
    MADIS_ROWS_SQL,
    MESONET_ROWS_SQL,
    NWS_DAYS_SQL,
    SCAN_DAYS_SQL,
    with_ctes,
)

MERGE_CTES = (
    HADS_ROWS_SQL,
    MESONET_ROWS_SQL,
    MADIS_ROWS_SQL,
    NWS_DAYS_SQL,
    SCAN_DAYS_SQL,
    """
cands AS (
  SELECT * FROM (
    SELECT 'hads' AS provider, source_id, obs_date, rf_mm FROM hads_days WHERE n_readings >= 23 AND coverage >= 0.95
    UNION ALL SELECT 'synoptic', source_id, obs_date, rf_mm FROM meso_days WHERE coverage >= 0.95
    UNION ALL SELECT 'nws', nwsli, obs_date, rf_mm FROM nws_days
    UNION ALL SELECT 'madis', source_id, obs_date, rf_mm FROM madis_days WHERE n_readings >= 23 AND coverage >= 0.95
    UNION ALL SELECT 'scan', scan_id, obs_date, rf_mm FROM scan_days
  ) WHERE rf_mm IS NOT NULL
),
xwalk AS (
  SELECT DISTINCT provider, source_id, skn FROM (
    SELECT 'hads' AS provider, nesdis_id AS source_id, skn FROM gauge_stations
    UNION ALL SELECT 'scan', scan_id, skn FROM gauge_stations
    UNION ALL SELECT 'synoptic', nws_id, skn FROM gauge_stations
    UNION ALL SELECT 'nws', nws_id, skn FROM gauge_stations
    UNION ALL SELECT 'madis', nws_id, skn FROM gauge_stations
  ) WHERE source_id IS NOT NULL AND trim(source_id) <> ''
),
mapped AS (SELECT c.provider, c.source_id, c.obs_date, c.rf_mm, x.skn FROM cands c JOIN xwalk x USING (provider, source_id)),
merged AS (
  SELECT skn, obs_date, rf_mm, provider, source_id FROM (
    SELECT *, row_number() OVER (PARTITION BY skn, obs_date
        ORDER BY list_position(['synoptic', 'hads', 'nws', 'madis', 'scan'], provider), source_id, rf_mm) AS rn
    FROM mapped) WHERE rn = 1
),
capped AS (SELECT skn, obs_date, CASE WHEN rf_mm <= 500 THEN rf_mm END AS rf_mm, rf_mm > 500 AS capped FROM merged),
regions AS (
  SELECT skn, upper(trim(island)) AS island_code,
    CASE WHEN upper(trim(island)) IN ('MA', 'KO', 'LA', 'MO') THEN 'MN'
         WHEN upper(trim(island)) IN ('BI', 'OA', 'KA') THEN upper(trim(island)) END AS region
  FROM gauge_stations
),
reporting AS (
  SELECT c.skn, c.obs_date, r.region, c.rf_mm FROM capped c JOIN regions r USING (skn)
  WHERE c.rf_mm IS NOT NULL AND r.region IS NOT NULL
),
state AS (
  SELECT s.skn, s.last_rf_date, g.station_name, g.island, g.network, g.lat, g.lon FROM (
    SELECT coalesce(p.skn, n.skn) AS skn, greatest(p.last_rf_date, n.new_date) AS last_rf_date
    FROM prior_last_seen p FULL JOIN (SELECT skn, max(obs_date) AS new_date FROM merged GROUP BY skn) n ON p.skn = n.skn
  ) s LEFT JOIN gauge_stations g ON s.skn = g.skn
)""",
)


def merge_sql(body: str, *extra: str) -> str:
    return with_ctes(*MERGE_CTES, *extra, body=body)


STATION_CROSSWALK_SQL = merge_sql("SELECT provider, source_id, skn FROM xwalk")

DAILY_STATION_MERGE_SQL = merge_sql("SELECT skn, obs_date, rf_mm, provider, source_id FROM merged")

UNKNOWN_STATION_REGISTER_SQL = merge_sql(
    """SELECT provider, source_id, max(obs_date) AS last_date, count(DISTINCT obs_date) AS n_days
FROM cands c WHERE NOT EXISTS (SELECT 1 FROM xwalk x WHERE x.provider = c.provider AND x.source_id = c.source_id)
GROUP BY provider, source_id"""
)

SOURCE_COUNTS_SQL = merge_sql(
    """SELECT obs_date, datastream, station_count, unique_count FROM (
  SELECT d.obs_date, p.provider AS datastream,
    (SELECT count(DISTINCT skn) FROM mapped m WHERE m.obs_date = d.obs_date AND m.provider = p.provider) AS station_count,
    (SELECT count(DISTINCT skn) FROM merged m WHERE m.obs_date = d.obs_date AND m.provider = p.provider) AS unique_count
  FROM (SELECT DISTINCT obs_date FROM merged) d,
       (SELECT unnest(['synoptic', 'hads', 'nws', 'madis', 'scan']) AS provider) p
) per
UNION ALL
SELECT obs_date, 'SUBTOTAL', sum(station_count)::BIGINT, sum(unique_count)::BIGINT FROM (
  SELECT obs_date, provider, count(DISTINCT skn) AS station_count, 0 AS unique_count FROM mapped
  WHERE obs_date IN (SELECT obs_date FROM merged) GROUP BY ALL
  UNION ALL SELECT obs_date, provider, 0, count(DISTINCT skn) FROM merged GROUP BY ALL
) GROUP BY obs_date
UNION ALL
SELECT obs_date, 'TOTAL', count(DISTINCT skn), count(DISTINCT skn) FROM merged GROUP BY obs_date"""
)

PROVIDER_AGREEMENT_SQL = merge_sql(
    """SELECT a.skn, a.obs_date, a.n_providers, a.min_mm, a.max_mm, a.max_mm - a.min_mm AS spread_mm,
       m.provider AS chosen_provider, m.rf_mm AS chosen_mm
FROM (SELECT skn, obs_date, count(DISTINCT provider)::INTEGER AS n_providers, min(rf_mm) AS min_mm, max(rf_mm) AS max_mm
      FROM mapped GROUP BY skn, obs_date HAVING count(DISTINCT provider) >= 2) a
JOIN merged m USING (skn, obs_date)"""
)

LAST_OBSERVATION_UPDATE_SQL = merge_sql("SELECT * FROM state")

STATION_REGIONS_SQL = merge_sql("SELECT skn, island_code, region FROM regions")

ACTIVE_STATIONS_SQL = merge_sql(
    """SELECT skn, last_rf_date, CAST(DATE '2024-02-29' - last_rf_date AS INTEGER) AS days_since,
       DATE '2024-02-29' - last_rf_date <= 730 AS active FROM state"""
)

STATION_CALENDAR_SQL = merge_sql(
    """SELECT w.skn, CAST(d.obs_date AS DATE) AS obs_date, m.rf_mm, m.rf_mm IS NOT NULL AS observed
FROM (SELECT skn FROM state WHERE DATE '2024-02-29' - last_rf_date <= 730
      UNION SELECT skn FROM merged WHERE obs_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29') w
CROSS JOIN (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS obs_date) d
LEFT JOIN merged m ON m.skn = w.skn AND m.obs_date = CAST(d.obs_date AS DATE)"""
)

DATA_VERSION_BY_DAY_SQL = merge_sql(
    """SELECT obs_date, age_days,
  CASE WHEN age_days < 1 THEN NULL WHEN age_days = 1 THEN 'preliminary' WHEN age_days <= 32 THEN 'provisional'
       WHEN age_days <= 180 THEN 'operational' ELSE 'archival' END AS data_version
FROM (SELECT DISTINCT obs_date, CAST(DATE '2024-03-01' - obs_date AS INTEGER) AS age_days FROM merged)"""
)

RANGE_CAPPED_VALUES_SQL = merge_sql("SELECT skn, obs_date, rf_mm, capped FROM capped")

WETTEST_STATION_DAYS_SQL = merge_sql(
    """SELECT region, month, rank, skn, obs_date, rf_mm FROM (
  SELECT region, CAST(date_trunc('month', obs_date) AS DATE) AS month, skn, obs_date, rf_mm,
    CAST(row_number() OVER (PARTITION BY region, date_trunc('month', obs_date) ORDER BY rf_mm DESC, skn, obs_date) AS INTEGER) AS rank
  FROM reporting) WHERE rank <= 5"""
)

REGIONAL_DAILY_SUMMARY_SQL = merge_sql(
    """SELECT region, obs_date, count(*) AS n_stations, avg(rf_mm) AS mean_mm, median(rf_mm) AS median_mm,
       max(rf_mm) AS max_mm, avg(CASE WHEN rf_mm > 0 THEN 1.0 ELSE 0.0 END) AS wet_share
FROM reporting GROUP BY region, obs_date"""
)
