"""Nightly runs: days run singly, in any order and again, leave the tables of one run over all of them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import duck
from pluvio.plans import network, network_sql, spatial
from pluvio.sources.tables import Tables

DAYS = ["2024-02-04", "2024-02-05", "2024-02-06"]
TABLES = [
    "raw_daily", "raw_daily_source", "source_counts", "quarantine", "daily_status", "screened_daily", "screening_summary",
    "unknown_stations", "last_seen",
]
FEED_TIME = {"hads_feed": "obs_time", "mesonet_feed": "date_time", "madis_feed": "obs_time", "nws_hourly": "obs_date", "scan_daily": "obs_date"}


def _rows(spark, out, table):
    df = spark.read.parquet(f"{out}/{table}")
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    """The feeds with the SCAN provider silent on one day."""
    t = Tables(spark, sf0001)
    return t.replaced(scan_daily=t["scan_daily"].where("obs_date != '2024-02-05'"))


def test_nightly_rows_are_the_merged_rows_of_the_day(spark, sf001):
    rows = spatial.nightly_update(spark, sf001, DAYS[0])
    merged = network.daily_station_merge(spark, sf001).where(F.col("obs_date") == DAYS[0])
    columns = ["skn", "obs_date", "rf_mm", "provider", "source_id"]
    assert rows.select(columns).exceptAll(merged.select(columns)).isEmpty() and rows.count() == merged.count() > 0
    assert rows.where("(status in ('kept', 'unscored')) != (screened_mm is not null)").isEmpty()


def test_late_revisions_match_merges_with_and_without_late_rows(spark, sf001):
    final = duck(sf001)
    want_final = {(r[0], r[1]): r[2:] for r in final.execute(f"SELECT skn, obs_date, rf_mm, provider, source_id FROM ({network_sql.DAILY_STATION_MERGE_SQL.rstrip().rstrip(';')})").fetchall()}
    for feed, time in (("hads_feed", "obs_time"), ("mesonet_feed", "date_time")):
        day = f"CAST({time} - INTERVAL 10 HOUR - INTERVAL 1 SECOND AS DATE)"
        final.execute(f"CREATE TABLE kept AS SELECT * FROM {feed} WHERE received_at <= {day} + INTERVAL 58 HOUR")
        final.execute(f"DROP VIEW {feed}")
        final.execute(f"ALTER TABLE kept RENAME TO {feed}")
    want_first = {(r[0], r[1]): r[2:] for r in final.execute(f"SELECT skn, obs_date, rf_mm, provider, source_id FROM ({network_sql.DAILY_STATION_MERGE_SQL.rstrip().rstrip(';')})").fetchall()}

    def differ(a, b):
        return a is None or b is None or abs(a[0] - b[0]) > 0.001 or a[1:] != b[1:]

    want = {k for k in want_final.keys() | want_first.keys() if differ(want_first.get(k), want_final.get(k))}
    got = network.late_data_revisions(spark, sf001).collect()
    assert {(r.skn, r.obs_date) for r in got} == want and len(got) == len(want) > 0
    assert {r.change for r in got} <= {"added", "removed", "changed"}
