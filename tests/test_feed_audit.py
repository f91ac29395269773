"""The feed audit accounts for every row read, and the quarantine holds exactly the rejected ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from pluvio.plans import feeds
from pluvio.sources.tables import Tables

FEED_TABLES = ["hads_feed", "mesonet_feed", "madis_feed", "nws_hourly", "scan_daily"]


def test_counts_equal_rows_read_and_quarantine_matches(spark, odd):
    t = Tables(spark, odd)
    report = feeds.feed_validation_report(spark, odd)
    read = sum(t[name].count() for name in FEED_TABLES)
    assert report.agg(F.sum("n_rows")).first()[0] == read
    rejected = report.where("reason != 'ok'").groupBy("provider", "reason").agg(F.sum("n_rows").alias("n"))
    quarantined = feeds.quarantine_rows(spark, odd).groupBy("provider", "reason").agg(F.count("*").alias("n"))
    assert rejected.exceptAll(quarantined).count() == 0 and quarantined.exceptAll(rejected).count() == 0
    assert report.where("reason = 'duplicate'").count() > 0


def test_one_kept_copy_per_reading(spark):
    # Made-up readings for the test: one reading sent five times, two of the copies identical.
    rows = [
        ("X1", "PC", "2024-01-02 00:00:00", 1.0, None, "2024-01-02 00:05:00"),
        ("X1", "PC", "2024-01-02 00:00:00", 1.0, None, "2024-01-02 00:05:00"),
        ("X1", " PC", "2024-01-02 00:00:00", 1.2, None, "2024-01-02 01:00:00"),
        ("X1", "PC", "2024-01-02 00:00:00", 1.1, "", "2024-01-02 02:00:00"),
        ("X1", "PC", "2024-01-02 00:00:00", 1.1, "", "2024-01-02 02:00:00"),
        ("X1", "PC", "2024-01-02 00:15:00", 1.3, "R", "2024-01-02 00:20:00"),
    ]
    hads = spark.createDataFrame(rows, "sta_id string, var string, t string, value double, random string, r string").select(
        "sta_id", F.lit("N1").alias("nws_sid"), "var", F.to_timestamp("t").alias("obs_time"), "value", "random",
        F.to_timestamp("r").alias("received_at"),
    )
    empty = {
        "mesonet_feed": "station_id string, var string, date_time timestamp, value string, received_at timestamp",
        "madis_feed": "station_id string, varname string, obs_time timestamp, value double",
        "nws_hourly": "nwsli string, nws_name string, obs_date date, hour_ending int, prec_mm_1hr double",
        "scan_daily": "scan_id string, obs_date date, rf_mm double",
    }
    tables = {"hads_feed": hads, **{k: spark.createDataFrame([], v) for k, v in empty.items()}}
    counts = {r.reason: r.n for r in feeds.classified_counts(tables).groupBy("reason").agg(F.sum("n").alias("n")).collect()}
    assert counts == {"ok": 1, "duplicate": 4, "flagged": 1}
    q = feeds.quarantine_rows(spark, tables).where("reason = 'duplicate'")
    # The earliest copy (1.0 at 00:05) is kept once; its twin and the three later copies are duplicates.
    assert sorted((r.value, r.variable) for r in q.collect()) == [("1.0", "PC"), ("1.1", "PC"), ("1.1", "PC"), ("1.2", " PC")]


def test_numbers_as_decimal_text(spark):
    numbers = spark.createDataFrame([(12.0,), (0.0005,), (-25000000.0,), (0.0,), (None,)], "n double")
    assert [r[0] for r in numbers.select(feeds.decimal_text("n")).collect()] == ["12.0", "0.0005", "-25000000.0", "0.0", None]
