"""Every query with a stated result, compared with an independent DuckDB statement."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from pluvio.plans import feed_sql, feeds, fill, fill_sql, network, network_sql, spatial, spatial_sql

FEEDS = [
    "hads_daily_totals", "mesonet_daily_totals", "madis_daily_totals", "nws_daily_totals", "scan_daily_totals",
    "hads_hourly_totals", "counter_increments", "reading_modal_interval", "provider_day_coverage",
    "late_rerun_days", "dedupe_feed_readings", "feed_validation_report", "rain_events",
]
NETWORK = [
    "station_crosswalk", "daily_station_merge", "unknown_station_register", "source_counts", "provider_agreement",
    "last_observation_update", "station_regions", "active_stations", "station_calendar", "data_version_by_day",
    "range_capped_values", "wettest_station_days", "regional_daily_summary",
]
FILL = [
    "gap_fill_daily", "fill_summary", "monthly_station_totals", "month_completeness", "monthly_region_files",
    "monthly_station_stats", "station_reporting_rate", "donor_table", "gap_fill_accuracy",
]
SPATIAL = [
    "station_grid_values", "climate_percentiles", "nearest_reporting_neighbours", "decluster_stations",
    "kriging_input_points", "distance_to_station", "terrain_layers", "mosaic_grids",
]
CASES = (
    [(n, feeds, feed_sql) for n in FEEDS]
    + [(n, network, network_sql) for n in NETWORK]
    + [(n, fill, fill_sql) for n in FILL]
    + [(n, spatial, spatial_sql) for n in SPATIAL]
)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name,mod,sqlmod", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck_sf001, name, mod, sqlmod):
    assert_same(getattr(mod, name)(spark, sf001), duck_sf001, getattr(sqlmod, name.upper() + "_SQL"))


ODD_CASES = [c for c in CASES if c[0] in FEEDS + NETWORK + ["gap_fill_daily", "gap_fill_accuracy", "monthly_station_totals"]]


@pytest.mark.parametrize("name,mod,sqlmod", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_duckdb_on_dirty_tables(spark, odd, duck_odd, name, mod, sqlmod):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same(getattr(mod, name)(spark, odd), duck_odd, getattr(sqlmod, name.upper() + "_SQL"))


def test_neighbour_features_match_duckdb(spark, data_dirs):
    """Neighbour features need regions with eleven reporting stations, which the larger tables have."""
    base = data_dirs["sf0.1"]
    assert_same(spatial.neighbour_features(spark, base), duck(base), spatial_sql.NEIGHBOUR_FEATURES_SQL)
