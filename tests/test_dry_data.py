"""Dry and constant data must not stop a job."""

from __future__ import annotations

import datetime as dt

from pluvio.operators import gapfill, maps, readings


def test_constant_series_has_no_rank_correlation(spark):
    days = [dt.date(2024, 1, i + 1) for i in range(10)]
    rows = [("a", d, float(i)) for i, d in enumerate(days)] + [("dry", d, 0.0) for d in days] + [("b", d, 2.0 * i) for i, d in enumerate(days)]
    values = spark.createDataFrame(rows, "skn string, obs_date date, rf_mm double")
    pairs = spark.createDataFrame([("a", "dry"), ("a", "b")], "target_skn string, donor_skn string")
    found = {r.donor_skn: r.spearman for r in gapfill.donor_statistics(pairs, values).collect()}
    assert found["dry"] is None and abs(found["b"] - 1) < 1e-9


def test_map_under_half_a_millimetre_is_scored_by_what_it_has(spark):
    rows = [(0.3, 0.8, 0.4, 0.1, 0.1), (100.0, 0.8, 0.4, 10.0, 20.0), (100.0, None, 0.4, 10.0, 20.0)]
    v = spark.createDataFrame(rows, "grid_max double, r2_rf double, p_ugly double, mae_rf double, rmse_rf double")
    assert [round(r.score, 6) for r in maps.scored(v).collect()] == [70.0, 80.0, 80.0]


def test_flat_map_is_classified(spark):
    flat = spark.createDataFrame([("2024-01", "OA", "low_1", 0.0, 0.0, False)],
                                 "month string, region string, candidate string, near_slope_deg_mean double, all_slope_deg_mean double, any_negative boolean")
    assert maps.rule_classifier(flat).first()["map_class"] == "notUgly"


def test_only_decimal_text_is_an_amount(spark):
    texts = spark.createDataFrame([(x,) for x in ("NaN", "inf", "5d", "NA", "", " 2.50 ", "-1", "1e-1")], "value string")
    assert [r[0] for r in texts.select(readings.mesonet_amount("value")).collect()] == [None] * 5 + [2.5, -1.0, 0.1]
