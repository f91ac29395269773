"""Column functions against hand-worked values and plain Python computations."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pluvio.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("x", [-6.0, -2.5, -1.0, -0.3, 0.0, 0.4, 1.0, 1.96, 3.3, 7.0])
def test_normal_cdf_matches_erf(spark, x):
    assert abs(one(spark, C.normal_cdf(F.lit(x))) - 0.5 * (1 + math.erf(x / math.sqrt(2)))) < 1e-7


def test_rain_percentile_hand_cases(spark):
    assert one(spark, C.rain_percentile(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.4))) == pytest.approx(0.6)
    assert one(spark, C.rain_percentile(F.lit(1.0), F.lit(0.0), F.lit(1.0), F.lit(0.4))) == pytest.approx(0.8, abs=1e-7)
    assert one(spark, C.rain_percentile(F.lit(None).cast("double"), F.lit(0.0), F.lit(1.0), F.lit(0.4))) is None


def test_local_day_midnight_closes_previous_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 10, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 1, 2, 10, 5, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    days = [r[0] for r in df.select(C.local_day("ts")).collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_local_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 10, 5, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.local_day("ts")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("age,label", [(0, None), (1, "preliminary"), (32, "provisional"), (33, "operational"),
                                       (180, "operational"), (181, "archival")])
def test_data_version(spark, age, label):
    assert one(spark, C.data_version(F.lit(age))) == label


@pytest.mark.parametrize("r2,label", [(0.8, "high"), (0.6, "good"), (0.59, "moderate"), (0.2, "low"), (0.1, "lowest")])
def test_quality_label(spark, r2, label):
    assert one(spark, C.quality_label(F.lit(r2))) == label


def test_haversine_matches_python(spark):
    got = one(spark, C.haversine_m(F.lit(21.3), F.lit(-157.8), F.lit(19.7), F.lit(-155.1)))
    assert got == pytest.approx(C.haversine_py(21.3, -157.8, 19.7, -155.1), rel=1e-12)


def test_percent_rounds_half_to_even(spark):
    assert one(spark, C.round_half_even_pct(F.lit(1), F.lit(8))) == pytest.approx(12.5)
    assert one(spark, C.round_half_even_pct(F.lit(1), F.lit(0))) is None
