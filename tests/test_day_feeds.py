"""Feed rows picked for single days give the same station-days as the whole feed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pluvio.operators import readings as R
from pluvio.sources.tables import Tables

FEEDS = {
    "hads_feed": (R.usable_hads, R.hads_days, "sta_id", "obs_time"),
    "mesonet_feed": (R.usable_mesonet, R.mesonet_days, "station_id", "date_time"),
    "madis_feed": (R.usable_madis, R.madis_days, "station_id", "obs_time"),
}


@pytest.mark.parametrize("name", FEEDS)
@pytest.mark.parametrize("silent", [0, 12])
def test_days_from_picked_rows_equal_days_from_all(spark, sf0001, name, silent):
    """``silent`` days before the wanted one without any reading send the search back into history."""
    usable, totals, station, time = FEEDS[name]
    day = dt.date(2024, 2, 20)
    feed = Tables(spark, sf0001)[name]
    gap = (F.col(time) >= R.day_start(day - dt.timedelta(days=silent))) & (F.col(time) < R.day_start(day))
    # One station reports all the time, so stations with and without recent readings meet.
    keeps_on = F.col(station) == feed.agg(F.min(station)).first()[0]
    feed = feed.where(~gap | keeps_on)
    picked = R.rows_for_days(feed, usable, station, time, [day])
    whole, part = (sorted(map(str, totals(f).where(F.col("obs_date") == day).collect())) for f in (feed, picked))
    assert whole == part and whole
    assert picked.count() < feed.count() / 2


def test_madis_variable_choice_with_copies(spark):
    rng = random.Random(3)
    noon = dt.datetime(2024, 2, 1, 22, tzinfo=dt.timezone.utc)
    rows = [
        (rng.choice("ab"), rng.choice(["precipAccum", "rawPrecip", "rawPrecip"]), noon + dt.timedelta(hours=12 * rng.randrange(12)), float(rng.randrange(5)))
        for _ in range(40)
    ]
    rows += [("hot", "rawPrecip", noon, 1.0 + i % 3) for i in range(3000)]
    distinct, expected = set(rows), {}
    for station, _, time, _ in distinct:
        same_day = [r for r in distinct if r[0] == station and (r[2] - dt.timedelta(hours=10, seconds=1)).date() == (time - dt.timedelta(hours=10, seconds=1)).date()]
        var = "precipAccum" if any(r[1] == "precipAccum" for r in same_day) else "rawPrecip"
        values = [r[3] for r in same_day if r[1] == var and r[2] == time]
        if values:
            expected[station, time.timestamp()] = (min(values), var)
    feed = spark.createDataFrame(rows, "station_id string, varname string, obs_time timestamp, value double")
    got = R.madis_readings(feed).withColumn("t", F.unix_seconds("obs_time")).collect()
    assert {(r.source_id, float(r.t)): (r.value, r.used_var) for r in got} == expected and len(got) == len(expected)
