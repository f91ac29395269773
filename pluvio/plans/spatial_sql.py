"""DuckDB statements stating what the spatial jobs return (tests compare against them)."""

from __future__ import annotations

from pluvio.plans.fill_sql import fill_sql

# Coefficients of the normal distribution approximation 26.2.17 (Abramowitz and Stegun).
_P = 0.2316419
_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def phi_sql(x: str) -> str:
    t = f"(1.0 / (1.0 + {_P} * abs({x})))"
    poly = f"({t} * ({_B[0]} + {t} * ({_B[1]} + {t} * ({_B[2]} + {t} * ({_B[3]} + {t} * {_B[4]})))))"
    upper = f"(1.0 - exp(-abs({x}) * abs({x}) / 2) / sqrt(2 * pi()) * {poly})"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0 THEN {upper} ELSE 1.0 - {upper} END)"


def pct_sql(mm: str, meanlog: str, sdlog: str, pop: str) -> str:
    z = f"((ln(CASE WHEN {mm} > 0 THEN {mm} END) - {meanlog}) / {sdlog})"
    return f"(CASE WHEN {mm} IS NULL THEN NULL WHEN {mm} <= 0 THEN 1.0 - {pop} ELSE 1.0 - {pop} + {pop} * {phi_sql(z)} END)"


def hav_sql(lat1, lon1, lat2, lon2) -> str:
    return (
        f"(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


def season(p: str) -> str:
    return f"CASE WHEN month(obs_date) BETWEEN 5 AND 10 THEN wet_{p} ELSE dry_{p} END"


SPATIAL_CTES = f"""
spec AS (SELECT * FROM grid_spec LIMIT 1),
station_cells AS (
  SELECT g.skn, c.cell_id, c.region AS cell_region, c.clim_mm, c.ann_meanlog, c.ann_sdlog, c.ann_pop,
         c.wet_meanlog, c.wet_sdlog, c.wet_pop, c.dry_meanlog, c.dry_sdlog, c.dry_pop
  FROM gauge_stations g, spec s
  JOIN grid_cells c ON c.cell_row = CAST(floor((s.ymax - g.lat) / s.yres) AS INTEGER)
                   AND c.cell_col = CAST(floor((g.lon - s.xmin) / s.xres) AS INTEGER)
),
rpoints AS (
  SELECT r.region, r.obs_date, r.skn, g.lat, g.lon, r.rf_mm,
    {pct_sql('r.rf_mm', 'c.ann_meanlog', 'c.ann_sdlog', 'c.ann_pop')} AS ann_pct,
    {pct_sql('r.rf_mm', 'CASE WHEN month(r.obs_date) BETWEEN 5 AND 10 THEN c.wet_meanlog ELSE c.dry_meanlog END',
             'CASE WHEN month(r.obs_date) BETWEEN 5 AND 10 THEN c.wet_sdlog ELSE c.dry_sdlog END',
             'CASE WHEN month(r.obs_date) BETWEEN 5 AND 10 THEN c.wet_pop ELSE c.dry_pop END')} AS season_pct
  FROM reporting r JOIN gauge_stations g USING (skn) LEFT JOIN station_cells c USING (skn)
),
nbrs AS (
  SELECT * FROM (
    SELECT a.skn, a.obs_date, a.region, b.skn AS other_skn, {hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_m,
      CAST(row_number() OVER (PARTITION BY a.skn, a.obs_date ORDER BY {hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')}, b.skn) AS INTEGER) AS rank
    FROM rpoints a JOIN rpoints b ON a.region = b.region AND a.obs_date = b.obs_date AND a.skn <> b.skn
  ) WHERE rank <= 10
),
dclust AS (
  WITH RECURSIVE pts AS (
    SELECT t.month, t.skn, g.lat, g.lon, g.network FROM totals t JOIN gauge_stations g USING (skn)
  ),
  edges AS (
    SELECT a.month, a.skn AS a, b.skn AS b FROM pts a JOIN pts b ON a.month = b.month AND a.skn <> b.skn
    WHERE {hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 500
  ),
  cc(month, skn, label) AS (
    SELECT month, skn, skn FROM pts
    UNION SELECT e.month, e.b, c.label FROM cc c JOIN edges e ON e.month = c.month AND e.a = c.skn
  )
  SELECT month, skn, cluster_id, count(*) OVER (PARTITION BY month, cluster_id) AS cluster_size,
    row_number() OVER (PARTITION BY month, cluster_id ORDER BY skn) = 1 AS map_data
  FROM (SELECT month, skn, min(label) AS cluster_id FROM cc GROUP BY month, skn)
),
kpts AS (
  SELECT month, skn, region, lon, lat, rf_mm, cm AS clim_mean, rf_mm / cm AS anom, ln(rf_mm / cm + 1) AS z, map_data FROM (
    SELECT t.month, t.skn, c.cell_region AS region, g.lon, g.lat, t.rf_mm,
      CASE WHEN c.clim_mm[month(t.month)] = 0 THEN 0.001 ELSE c.clim_mm[month(t.month)] END AS cm, d.map_data
    FROM totals t JOIN station_cells c USING (skn) JOIN gauge_stations g USING (skn) LEFT JOIN dclust d USING (month, skn))
)"""


def spatial_sql(body: str) -> str:
    return fill_sql(body, extra=SPATIAL_CTES)


STATION_GRID_VALUES_SQL = spatial_sql("SELECT * FROM station_cells")

CLIMATE_PERCENTILES_SQL = spatial_sql(
    f"""SELECT q.skn, q.obs_date, q.rf_mm, {pct_sql('q.rf_mm', 'ann_meanlog', 'ann_sdlog', 'ann_pop')} AS ann_pct,
  {pct_sql('q.rf_mm', season('meanlog'), season('sdlog'), season('pop'))} AS season_pct
FROM qc_labels q JOIN station_cells c USING (skn)"""
)

NEAREST_REPORTING_NEIGHBOURS_SQL = spatial_sql("SELECT skn, obs_date, region, rank, other_skn, dist_m FROM nbrs")

NEIGHBOUR_FEATURES_SQL = spatial_sql(
    """SELECT p.skn, p.obs_date, p.region, p.lon, p.lat, p.rf_mm, p.ann_pct, p.season_pct,
  list(n.dist_m ORDER BY n.rank) AS nb_dist_m, list(o.rf_mm ORDER BY n.rank) AS nb_rf_mm,
  list(o.ann_pct ORDER BY n.rank) AS nb_ann_pct, list(o.season_pct ORDER BY n.rank) AS nb_season_pct
FROM rpoints p JOIN nbrs n ON n.skn = p.skn AND n.obs_date = p.obs_date
JOIN rpoints o ON o.skn = n.other_skn AND o.obs_date = n.obs_date
GROUP BY p.skn, p.obs_date, p.region, p.lon, p.lat, p.rf_mm, p.ann_pct, p.season_pct
HAVING count(*) = 10"""
)

DECLUSTER_STATIONS_SQL = spatial_sql("SELECT month, skn, cluster_id, cluster_size, map_data FROM dclust")

KRIGING_INPUT_POINTS_SQL = spatial_sql("SELECT month, skn, region, lon, lat, rf_mm, clim_mean, anom, z, map_data FROM kpts")

DISTANCE_TO_STATION_SQL = spatial_sql(
    f"""SELECT k.month, c.cell_id, c.region, min({hav_sql('c.lat', 'c.lon', 'k.lat', 'k.lon')}) AS dist_m,
  min({hav_sql('c.lat', 'c.lon', 'k.lat', 'k.lon')}) < 1000 AS near
FROM grid_cells c JOIN kpts k ON k.region = c.region AND k.map_data
GROUP BY k.month, c.cell_id, c.region"""
)

_NB9 = """
SELECT c.cell_row, c.cell_col, c.lat,
  max(CASE WHEN n.cell_row = c.cell_row - 1 AND n.cell_col = c.cell_col - 1 THEN n.v END) AS a,
  max(CASE WHEN n.cell_row = c.cell_row - 1 AND n.cell_col = c.cell_col THEN n.v END) AS b,
  max(CASE WHEN n.cell_row = c.cell_row - 1 AND n.cell_col = c.cell_col + 1 THEN n.v END) AS c,
  max(CASE WHEN n.cell_row = c.cell_row AND n.cell_col = c.cell_col - 1 THEN n.v END) AS d,
  max(CASE WHEN n.cell_row = c.cell_row AND n.cell_col = c.cell_col THEN n.v END) AS e,
  max(CASE WHEN n.cell_row = c.cell_row AND n.cell_col = c.cell_col + 1 THEN n.v END) AS f,
  max(CASE WHEN n.cell_row = c.cell_row + 1 AND n.cell_col = c.cell_col - 1 THEN n.v END) AS g,
  max(CASE WHEN n.cell_row = c.cell_row + 1 AND n.cell_col = c.cell_col THEN n.v END) AS h,
  max(CASE WHEN n.cell_row = c.cell_row + 1 AND n.cell_col = c.cell_col + 1 THEN n.v END) AS i
FROM {src} c JOIN {src} n ON n.cell_row BETWEEN c.cell_row - 1 AND c.cell_row + 1 AND n.cell_col BETWEEN c.cell_col - 1 AND c.cell_col + 1
GROUP BY c.cell_row, c.cell_col, c.lat HAVING count(n.v) = 9"""

_SLOPE = """degrees(atan(sqrt(pow(((c + 2 * f + i) - (a + 2 * d + g)) / (8 * sx.xres * 111320.0 * cos(radians(lat))), 2)
  + pow(((g + 2 * h + i) - (a + 2 * b + c)) / (8 * sx.yres * 110574.0), 2))))"""

TERRAIN_LAYERS_SQL = f"""
WITH sx AS (SELECT * FROM grid_spec LIMIT 1),
surf AS (SELECT cell_row, cell_col, lat, clim_mm[1] AS v FROM grid_cells),
n1 AS ({_NB9.format(src='surf')}),
t1 AS (
  SELECT cell_row, cell_col, lat, {_SLOPE} AS slope_deg,
    greatest(a, b, c, d, e, f, g, h, i) - least(a, b, c, d, e, f, g, h, i) AS roughness,
    (abs(a - e) + abs(b - e) + abs(c - e) + abs(d - e) + abs(f - e) + abs(g - e) + abs(h - e) + abs(i - e)) / 8 AS tri
  FROM n1, sx
),
slope_surf AS (SELECT cell_row, cell_col, lat, slope_deg AS v FROM t1),
n2 AS ({_NB9.format(src='slope_surf')}),
t2 AS (SELECT cell_row, cell_col, {_SLOPE} AS curvature FROM n2, sx)
SELECT CAST(t1.cell_row AS BIGINT) * (SELECT ncol FROM sx) + t1.cell_col AS cell_id, slope_deg, roughness, tri, curvature
FROM t1 LEFT JOIN t2 USING (cell_row, cell_col)"""

MOSAIC_GRIDS_SQL = """
SELECT cell_row, cell_col, CAST(cell_row AS BIGINT) * (SELECT ncol FROM grid_spec LIMIT 1) + cell_col AS cell_id,
  max(clim_mm[1]) AS value, CAST(count(DISTINCT region) AS INTEGER) AS n_regions
FROM grid_cells GROUP BY cell_row, cell_col"""
