"""Hand-worked cases of the feed operators, on rows built by the test."""

from __future__ import annotations

import datetime as dt
import re

from pluvio.operators import readings as R

UTC = dt.timezone.utc


def ts(h, m=0, day=2):
    return dt.datetime(2024, 1, day, h, m, tzinfo=UTC)


def test_counter_increments_and_resets(spark):
    # Made-up HADS rows: inches 1.0, 1.1, 0.0 (reset), 0.2.
    rows = [("P1", "N1", "PC", ts(11 + i), v, None, ts(11 + i, 5)) for i, v in enumerate([1.0, 1.1, 0.0, 0.2])]
    feed = spark.createDataFrame(rows, "sta_id string, nws_sid string, var string, obs_time timestamp, value double, random string, received_at timestamp")
    steps = R.counter_steps(R.hads_readings(feed)).orderBy("obs_time").collect()
    inc = [None if r.increment is None else round(r.increment, 6) for r in steps]
    assert inc == [None, 2.54, None, 5.08]
    assert [r.status for r in steps] == ["first", "ok", "reset", "ok"]


def test_modal_interval_tie_goes_to_first_gap(spark):
    # Gaps of 60, 15, 15 and 60 minutes.
    minutes = [0, 60, 75, 90, 150]
    rows = [("S", ts(11 + m // 60, m % 60), 0.0, ts(12)) for m in minutes]
    df = spark.createDataFrame(rows, "source_id string, obs_time timestamp, value double, received_at timestamp")
    mode = R.modal_interval(R.with_previous(R.first_transmission(df))).collect()
    assert [r.interval_s for r in mode] == [3600]


def test_first_transmission_keeps_earliest_copy(spark):
    rows = [("S", ts(12), 2.0, ts(13)), ("S", ts(12), 1.0, ts(12, 30)), ("S", ts(12), 0.5, ts(12, 30))]
    df = spark.createDataFrame(rows, "source_id string, obs_time timestamp, value double, received_at timestamp")
    got = R.first_transmission(df).collect()
    assert len(got) == 1 and got[0].value == 0.5


def test_all_null_hour_is_zero(spark):
    rows = [("P1", "N1", "PC", ts(11), 1.0, None, ts(11)), ("P1", "N1", "PC", ts(12, 30), 0.5, None, ts(12, 31))]
    feed = spark.createDataFrame(rows, "sta_id string, nws_sid string, var string, obs_time timestamp, value double, random string, received_at timestamp")
    hours = R.hourly_totals(R.counter_steps(R.hads_readings(feed))).collect()
    assert sorted(r.rf_mm for r in hours) == [0.0, 0.0]


def test_coverage_gate_thresholds(spark):
    days = spark.createDataFrame(
        [("a", 23, 3600, 23 * 3600 / 86400), ("b", 22, 3600, 22 * 3600 / 86400), ("c", 274, 300, 274 * 300 / 86400), ("d", 273, 300, 273 * 300 / 86400)],
        "source_id string, n_readings long, interval_s long, coverage double",
    )
    assert sorted(r.source_id for r in R.gate(days, 23).collect()) == ["a", "c"]
    assert sorted(r.source_id for r in R.gate(days, None).collect()) == ["a", "c"]


def _per_reading_days(readings, counter: bool):
    """Station-day totals the long way: per-reading previous rows, then aggregates and the modal join."""
    from pyspark.sql import functions as F

    steps = R.counter_steps(readings) if counter else R.with_previous(readings)
    amount = "increment" if counter else "value"
    days = steps.groupBy("source_id", "obs_date").agg(
        F.count("*").alias("n_readings"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("rf_mm")
    )
    mode = R.modal_interval(steps)
    return days.join(mode, ["source_id", "obs_date"], "left").select(
        "source_id", "obs_date", "n_readings", F.round("rf_mm", 9).alias("rf_mm"), "interval_s",
        F.coalesce("n_gaps", F.lit(0).cast("long")).alias("n_gaps"), "n_modal",
    )


def test_station_days_equal_per_reading_path(spark):
    """Random made-up series with missing days, gaps over a day, resets and tied gap counts."""
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(11)
    rows = []
    for s in ("A", "B", "C"):
        t = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
        v = 0.0
        for _ in range(400):
            t += dt.timedelta(minutes=rnd.choice([5, 10, 15, 15, 60, 60 * 30, 60 * 50]))
            v = 0.0 if rnd.random() < 0.03 else v + rnd.choice([0.0, 0.0, 0.1, 0.4])
            rows.append((s, t, round(v, 3), t))
    df = spark.createDataFrame(rows, "source_id string, obs_time timestamp, value double, received_at timestamp")
    readings = R.first_transmission(df)
    cols = ["source_id", "obs_date", "n_readings", "rf_mm", "interval_s", "n_gaps", "n_modal"]
    for counter in (True, False):
        got = R.station_days(readings, counter).withColumn("rf_mm", F.round("rf_mm", 9)).select(*cols)
        want = _per_reading_days(readings, counter).select(*cols)
        assert got.count() == want.count() > 20
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_single_reading_day_has_no_modal_row(spark):
    """A station's first day with one reading has no gap, so no modal-interval row."""
    from pluvio.plans import feeds

    # Made-up feeds: platform P1 reports once on 2 January, then three times on 3 January.
    times = [ts(12, day=2), ts(12, day=3), ts(12, 15, day=3), ts(12, 30, day=3)]
    hads = spark.createDataFrame(
        [("P1", "N1", "PC", t, 1.0, None, t) for t in times],
        "sta_id string, nws_sid string, var string, obs_time timestamp, value double, random string, received_at timestamp",
    )
    tables = {
        "hads_feed": hads,
        "mesonet_feed": spark.createDataFrame([], "station_id string, var string, date_time timestamp, value string, received_at timestamp"),
        "madis_feed": spark.createDataFrame([], "station_id string, varname string, obs_time timestamp, value double"),
    }
    rows = feeds.reading_modal_interval(spark, tables).collect()
    assert [(r.obs_date.day, r.interval_s, r.n_gaps) for r in rows] == [(3, 900, 3)]


def sorts_within_days(days) -> int:
    """How often a plan sorts the readings of station-days by a third column."""
    plan = days._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Sort \[source_id#\d+ [^,]*, obs_date#\d+ [^],]*, \w", plan))


def test_hads_readings_are_sorted_once(spark):
    rows = spark.createDataFrame([], "source_id string, nws_sid string, obs_time timestamp, received_at timestamp, value double")
    assert sorts_within_days(R.hads_days_from_usable(rows)) == 1


def test_mesonet_readings_are_sorted_once(spark):
    rows = spark.createDataFrame([], "source_id string, obs_time timestamp, received_at timestamp, value double")
    assert sorts_within_days(R.mesonet_days_from_usable(rows)) == 1


def test_copies_are_removed_without_a_sort_of_their_own(spark):
    rows = spark.createDataFrame([], "source_id string, obs_time timestamp, received_at timestamp, value double")
    plan = R.mesonet_days_from_usable(rows)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[[^\]]*obs_time", plan)) == 1
