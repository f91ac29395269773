"""DuckDB statements stating what the monthly jobs return (tests compare against them)."""

from __future__ import annotations

from pluvio.plans.network_sql import merge_sql


def months_sql(months: list[tuple[str, str]]) -> str:
    rows = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in months)
    return f"months AS (SELECT * FROM (VALUES {rows}) m(month, as_of))"


FILL_CTES = """
who AS (
  SELECT m.month, m.as_of, s.skn FROM months m JOIN state s ON m.as_of - s.last_rf_date <= 730
  UNION
  SELECT m.month, m.as_of, g.skn FROM months m JOIN merged g ON CAST(date_trunc('month', g.obs_date) AS DATE) = m.month
),
days AS (SELECT month, as_of, CAST(unnest(generate_series(month, as_of, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM months),
raw_cal AS (
  SELECT w.month, w.as_of, w.skn, d.obs_date, g.rf_mm, g.rf_mm IS NOT NULL AS observed
  FROM who w JOIN days d USING (month, as_of) LEFT JOIN merged g ON g.skn = w.skn AND g.obs_date = d.obs_date
),
cal AS (
  SELECT w.month, w.as_of, w.skn, d.obs_date, c.rf_mm
  FROM who w JOIN days d USING (month, as_of) LEFT JOIN capped c ON c.skn = w.skn AND c.obs_date = d.obs_date
),
donors AS (SELECT DISTINCT target_skn, donor_skn, spearman, ratio FROM gap_donors),
offers AS (
  SELECT g.month, g.skn, g.obs_date, d.ratio * o.rf_mm AS part,
    row_number() OVER (PARTITION BY g.month, g.skn, g.obs_date ORDER BY d.spearman DESC NULLS LAST, d.donor_skn) AS r
  FROM cal g JOIN donors d ON d.target_skn = g.skn
  JOIN capped o ON o.skn = d.donor_skn AND o.obs_date = g.obs_date AND o.rf_mm IS NOT NULL
  WHERE g.rf_mm IS NULL
),
fills AS (SELECT month, skn, obs_date, avg(part) AS fill, count(*) AS n FROM offers WHERE r <= 3 GROUP BY ALL),
filled0 AS (
  SELECT c.month, c.as_of, c.skn, c.obs_date, coalesce(c.rf_mm, f.fill) AS rf_mm,
    c.rf_mm IS NULL AND f.fill IS NOT NULL AS filled,
    CAST(CASE WHEN c.rf_mm IS NULL THEN coalesce(f.n, 0) ELSE 0 END AS INTEGER) AS n_donors
  FROM cal c LEFT JOIN fills f USING (month, skn, obs_date)
),
filled AS (
  SELECT * FROM filled0 WHERE (month, skn) IN (SELECT month, skn FROM filled0 GROUP BY month, skn HAVING count(rf_mm) > 0)
),
totals AS (
  SELECT skn, month, sum(rf_mm) AS rf_mm, CAST(count(*) AS INTEGER) AS n_days FROM filled
  GROUP BY skn, month, as_of HAVING count(rf_mm) = as_of - month + 1 AND count(*) = as_of - month + 1
),
grouped AS (
  SELECT f.month, r.region, f.skn, f.obs_date, f.rf_mm FROM filled f JOIN regions r ON r.skn = f.skn AND r.region IS NOT NULL
  UNION ALL SELECT month, 'All', skn, obs_date, rf_mm FROM filled
),
region_files AS (
  SELECT r.region, t.skn, t.month, g.station_name, g.lat, g.lon, t.rf_mm
  FROM totals t JOIN regions r ON r.skn = t.skn AND r.region IS NOT NULL LEFT JOIN gauge_stations g ON g.skn = t.skn
)"""

FEB = [("2024-02-01", "2024-02-29")]
JAN_FEB = [("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29")]


def fill_sql(body: str, months=JAN_FEB, extra: str | None = None) -> str:
    parts = [months_sql(months), FILL_CTES] + ([extra] if extra else [])
    return merge_sql(body, *parts)


GAP_FILL_DAILY_SQL = fill_sql("SELECT skn, obs_date, rf_mm, filled, n_donors FROM filled", FEB)

GAP_FILL_ACCURACY_SQL = fill_sql(
    """SELECT skn, month, count(*) AS n_observed, count(guess) AS n_tested, avg(abs(rf_mm - guess)) AS mae_mm,
  sqrt(avg((rf_mm - guess) ** 2)) AS rmse_mm, avg(rf_mm - guess) AS bias_mm,
  CASE WHEN min(guess) < max(guess) AND min(rf_mm) FILTER (WHERE guess IS NOT NULL) < max(rf_mm) FILTER (WHERE guess IS NOT NULL)
       THEN corr(rf_mm, guess) ** 2 END AS rsq
FROM (SELECT c.skn, c.month, c.obs_date, c.rf_mm, g.guess FROM cal c LEFT JOIN guesses g USING (skn, obs_date) WHERE c.rf_mm IS NOT NULL)
GROUP BY skn, month""",
    extra="""guesses AS (
  SELECT skn, obs_date, avg(part) AS guess FROM (
    SELECT c.skn, c.obs_date, d.ratio * o.rf_mm AS part,
      row_number() OVER (PARTITION BY c.skn, c.obs_date ORDER BY d.spearman DESC NULLS LAST, d.donor_skn) AS r
    FROM cal c JOIN donors d ON d.target_skn = c.skn AND d.donor_skn <> c.skn
    JOIN capped o ON o.skn = d.donor_skn AND o.obs_date = c.obs_date AND o.rf_mm IS NOT NULL
    WHERE c.rf_mm IS NOT NULL)
  WHERE r <= 3 GROUP BY skn, obs_date
)""",
)

FILL_SUMMARY_SQL = fill_sql(
    """SELECT obs_date, na_unfilled, rf_unfilled, na_filled, rf_filled,
  round_even(na_unfilled / (na_unfilled + rf_unfilled), 3) * 100 AS unfilled_na_per,
  round_even(na_filled / nullif(na_filled + rf_filled, 0), 3) * 100 AS filled_na_per,
  round_even((rf_filled - rf_unfilled) / nullif(rf_unfilled, 0), 3) * 100 AS per_rf_change,
  round_even((na_filled - na_unfilled) / nullif(na_unfilled, 0), 3) * 100 AS per_na_change
FROM (SELECT obs_date, count(*) FILTER (WHERE rf_mm IS NULL) AS na_unfilled, count(rf_mm) AS rf_unfilled FROM cal GROUP BY obs_date) b
JOIN (SELECT obs_date, count(*) FILTER (WHERE rf_mm IS NULL) AS na_filled, count(rf_mm) AS rf_filled FROM filled GROUP BY obs_date) a
USING (obs_date)""",
    FEB,
)

MONTHLY_STATION_TOTALS_SQL = fill_sql("SELECT skn, month, rf_mm, n_days FROM totals")

MONTH_COMPLETENESS_SQL = fill_sql(
    """SELECT s.month, s.region, s.n_stations, m.n_missing, m.missing_days
FROM (SELECT month, region, count(DISTINCT skn) AS n_stations FROM grouped GROUP BY month, region) s
JOIN (SELECT month, region, CAST(count(*) FILTER (WHERE v = 0) AS INTEGER) AS n_missing,
             coalesce(string_agg(CASE WHEN v = 0 THEN strftime(obs_date, '%Y-%m-%d') END, ',' ORDER BY obs_date), '') AS missing_days
      FROM (SELECT month, region, obs_date, count(rf_mm) AS v FROM grouped GROUP BY month, region, obs_date)
      GROUP BY month, region) m
USING (month, region)"""
)

MONTHLY_REGION_FILES_SQL = fill_sql("SELECT * FROM region_files")

MONTHLY_STATION_STATS_SQL = fill_sql(
    """SELECT month, region, count(rf_mm) AS n_stations, min(rf_mm) AS min_mm, avg(rf_mm) AS mean_mm,
  median(rf_mm) AS median_mm, max(rf_mm) AS max_mm, stddev_samp(rf_mm) AS sd_mm, stddev_samp(rf_mm) / sqrt(count(rf_mm)) AS se_mm
FROM (SELECT month, region, rf_mm FROM region_files UNION ALL SELECT month, 'All', rf_mm FROM region_files)
GROUP BY month, region"""
)

STATION_REPORTING_RATE_SQL = fill_sql(
    """SELECT c.skn, c.month, c.n_days, c.n_observed, coalesce(f.n_filled, 0) AS n_filled,
  c.n_days - c.n_observed - coalesce(f.n_filled, 0) AS n_missing, coalesce(g.longest_gap, 0) AS longest_gap,
  t.skn IS NOT NULL AS has_total
FROM (SELECT skn, month, CAST(count(*) AS INTEGER) AS n_days, CAST(count(*) FILTER (WHERE observed) AS INTEGER) AS n_observed
      FROM raw_cal GROUP BY skn, month) c
LEFT JOIN (SELECT skn, month, CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS n_filled FROM filled GROUP BY skn, month) f
  USING (skn, month)
LEFT JOIN (SELECT skn, month, CAST(max(len) AS INTEGER) AS longest_gap FROM (
             SELECT skn, month, grp, count(*) AS len FROM (
               SELECT skn, month, obs_date, observed,
                 (obs_date - month) - row_number() OVER (PARTITION BY skn, month, observed ORDER BY obs_date) AS grp
               FROM raw_cal) WHERE NOT observed GROUP BY skn, month, grp) GROUP BY skn, month) g
  USING (skn, month)
LEFT JOIN totals t USING (skn, month)"""
)

DONOR_TABLE_SQL = merge_sql(
    """SELECT target_skn, donor_skn, n_shared, spearman, ratio,
  coalesce(spearman > 0.6 AND n_shared >= 1100 AND ratio > 0.3 AND ratio < 2.7, false) AS passes
FROM (
  SELECT target_skn, donor_skn, count(*) AS n_shared,
    CASE WHEN stddev_pop(vt) > 0 AND stddev_pop(vd) > 0 THEN corr(rt, rd) END AS spearman,
    CASE WHEN avg(vd) <> 0 THEN avg(vt) / avg(vd) END AS ratio
  FROM (
    SELECT *, rank() OVER (PARTITION BY target_skn, donor_skn ORDER BY vt)
              + (count(*) OVER (PARTITION BY target_skn, donor_skn, vt) - 1) / 2.0 AS rt,
              rank() OVER (PARTITION BY target_skn, donor_skn ORDER BY vd)
              + (count(*) OVER (PARTITION BY target_skn, donor_skn, vd) - 1) / 2.0 AS rd
    FROM (
      SELECT p.target_skn, p.donor_skn, a.obs_date, a.rf_mm AS vt, b.rf_mm AS vd
      FROM pairs p JOIN capped a ON a.skn = p.target_skn JOIN capped b ON b.skn = p.donor_skn AND b.obs_date = a.obs_date
      WHERE a.rf_mm IS NOT NULL AND b.rf_mm IS NOT NULL))
  GROUP BY target_skn, donor_skn HAVING count(*) >= 3)""",
    """
pts AS (SELECT g.skn, r.region, g.lat, g.lon FROM gauge_stations g JOIN regions r USING (skn) WHERE r.region IS NOT NULL),
pairs AS (
  SELECT target_skn, donor_skn FROM (
    SELECT a.skn AS target_skn, b.skn AS donor_skn,
      row_number() OVER (PARTITION BY a.skn ORDER BY
        2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), b.skn) AS r
    FROM pts a JOIN pts b ON a.region = b.region AND a.skn <> b.skn) WHERE r <= 10
)""",
)
