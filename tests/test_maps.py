"""Assessing and choosing maps, on hand-worked cases; maps exist for every region with a station."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pluvio.operators import maps as MP
from pluvio.plans.spatial import Spatial, screened_totals

JAN = dt.date(2024, 1, 1)


def _validation(spark, rows):
    """Rows of (region, candidate, class, p_ugly, r2, mae, rmse, grid_max)."""
    data = [(JAN, r[0], r[1], r[1].split("_")[0], *r[2:]) for r in rows]
    return spark.createDataFrame(
        data, "month date, region string, candidate string, level string, map_class string, p_ugly double, "
        "r2_rf double, mae_rf double, rmse_rf double, grid_max double",
    )


def test_score_is_the_median_of_the_scores_present(spark):
    v = _validation(spark, [
        ("A", "low_free", "notUgly", 0.2, 0.5, 10.0, 20.0, 100.0),  # 50, 80, 90, 80
        ("B", "low_free", "notUgly", 0.2, None, 10.0, 20.0, 100.0),  # 80, 90, 80
        ("C", "low_free", "notUgly", 0.4, 0.5, 0.1, 0.1, 0.3),  # a dry map: 50, 60
    ])
    assert {r.region: r.score for r in MP.scored(v).collect()} == pytest.approx({"A": 80.0, "B": 80.0, "C": 55.0})


def test_ties_go_to_r2_then_mae_then_rmse_then_name(spark):
    # Every score of these maps is the median 80, so only the tie rules decide.
    v = _validation(spark, [
        ("R2", "low_a", "notUgly", 0.2, 0.6, 20.0, 20.0, 100.0), ("R2", "low_b", "notUgly", 0.2, 0.7, 20.0, 20.0, 100.0),
        ("MAE", "low_a", "notUgly", 0.2, 0.8, 20.0, 20.0, 100.0), ("MAE", "low_b", "notUgly", 0.2, 0.8, 15.0, 20.0, 100.0),
        ("RMSE", "low_a", "notUgly", 0.2, 0.8, 15.0, 22.0, 100.0), ("RMSE", "low_b", "notUgly", 0.2, 0.8, 15.0, 20.0, 100.0),
        ("NAME", "low_b", "notUgly", 0.2, 0.8, 20.0, 20.0, 100.0), ("NAME", "low_a", "notUgly", 0.2, 0.8, 20.0, 20.0, 100.0),
        ("CLEAN", "low_a", "isUgly", 0.6, 0.99, 1.0, 1.0, 100.0), ("CLEAN", "low_b", "notUgly", 0.4, 0.1, 60.0, 70.0, 100.0),
    ])
    best = {r.region: r.candidate for r in MP.select_best(v).collect()}
    assert best == {"R2": "low_b", "MAE": "low_b", "RMSE": "low_b", "NAME": "low_a", "CLEAN": "low_b"}


def test_a_clean_map_without_presets_wins_if_preferred(spark):
    v = _validation(spark, [
        ("A", "low_free", "notUgly", 0.4, 0.1, 60.0, 70.0, 100.0), ("A", "low_both", "notUgly", 0.1, 0.9, 1.0, 1.0, 100.0),
        ("B", "low_free", "isUgly", 0.6, 0.1, 60.0, 70.0, 100.0), ("B", "low_both", "notUgly", 0.1, 0.9, 1.0, 1.0, 100.0),
    ])
    assert {r.region: r.candidate for r in MP.select_best(v, prefer_free=True).collect()} == {"A": "low_free", "B": "low_both"}
    assert {r.candidate for r in MP.select_best(v).collect()} == {"low_both"}


def test_levels_escalate_until_a_clean_map(spark):
    ugly, clean = ("isUgly", 0.9, 0.5, 10.0, 10.0, 100.0), ("notUgly", 0.1, 0.5, 10.0, 10.0, 100.0)
    worse = ("isUgly", 0.95, 0.2, 40.0, 40.0, 100.0)
    v = _validation(spark, [
        ("low", "low_free", *clean), ("low", "med_both", *clean), ("low", "high_both", *clean),
        ("med", "low_free", *ugly), ("med", "med_both", *clean), ("med", "high_both", *clean),
        ("none", "low_free", *worse), ("none", "med_both", *worse), ("none", "high_both", *ugly),
    ])
    rows = MP.escalate(v).collect()
    assert {r.region: r.candidate for r in rows if r.is_winner} == {"low": "low_free", "med": "med_both", "none": "high_both"}
    assert {k: sum(r.region == k for r in rows) for k in ("low", "med", "none")} == {"low": 1, "med": 2, "none": 3}
    assert {r.region for r in rows if r.fallback} == {"none"}


def test_error_metrics_and_quality(spark):
    obs, pred = np.array([10.0, 20.0, 40.0, 30.0]), np.array([12.0, 18.0, 33.0, 33.0])
    rows = [(JAN, "OA", "c", float(o), float(p), float(o), float(p)) for o, p in zip(obs, pred)]
    loo = spark.createDataFrame(rows, "month date, region string, candidate string, obs_rf double, pred_rf double, obs_anom double, pred_anom double")
    m = MP.error_metrics(loo, MP.MAP_KEYS).first()
    r2 = np.corrcoef(obs, pred)[0, 1] ** 2
    assert (m.n_stations, m.r2_rf, m.mae_rf, m.bias_rf) == (4, pytest.approx(r2), pytest.approx(3.5), pytest.approx(1.0))
    assert m.rmse_rf == pytest.approx(np.sqrt(((obs - pred) ** 2).mean()))
    assert {(r.region, r.quality) for r in MP.quality(loo).collect()} == {("OA", "high"), ("All", "high")}


def test_surface_features_use_complete_cells_only(spark):
    """86 features; the cell without a curvature counts in none of the statistics."""
    cells = [(float(i), float(i), 2.0 * i, 1.0, float(i % 3), 500.0 * i, i < 3) for i in range(1, 8)] + [(-99.0, 9.0, 9.0, 9.0, None, 9.0, True)]
    layers = spark.createDataFrame(
        [(JAN, "OA", "c", *c) for c in cells],
        "month date, region string, candidate string, mm double, slope_deg double, roughness double, tri double, curvature double, dist_m double, near boolean",
    )
    f = MP.surface_features(layers).first()
    assert len(f) - len(MP.MAP_KEYS) == 85  # with the region, a feature too, 86
    assert (f.any_negative, f.all_mm_min, f.all_mm_max, f.all_mm_median, f.near_mm_max) == (True, 1.0, 7.0, 4.0, 2.0)
    assert f.all_slope_deg_dist_corr == pytest.approx(1.0) and f.all_slope_deg_dist_p05 and f.all_tri_dist_corr is None


def test_removed_values_leave_totals_and_never_donate(spark, sf001):
    plain = Spatial(spark, sf001, ["2024-01"])
    skn = plain.totals().orderBy("skn").first().skn
    before = {(r.skn, r.obs_date): r for r in plain.filled().collect()}
    day = next(r.obs_date for r in before.values() if r.skn == skn and not r.filled)

    def screened(removed):
        job = Spatial(spark, sf001, ["2024-01"], screened=True)
        job.__dict__["removed"] = spark.createDataFrame(removed, "skn string, obs_date date")
        return job

    nothing = screened_totals(screened([])).select("skn", "month", "rf_mm")
    assert nothing.exceptAll(plain.totals().select("skn", "month", "rf_mm")).isEmpty() and nothing.count() == plain.totals().count()
    job = screened([(skn, day)])
    after = {(r.skn, r.obs_date): r for r in job.filled().collect()}
    assert after[skn, day].filled or after[skn, day].rf_mm is None
    donors = {r.target_skn for r in job.t["gap_donors"].where(F.col("donor_skn") == skn).collect()}
    changed = {k for k in before if (before[k].rf_mm, before[k].filled) != (after[k].rf_mm, after[k].filled)}
    assert (skn, day) in changed and all(d == day and (s == skn or s in donors and before[s, d].filled) for s, d in changed)
    total = {r.skn: r for r in screened_totals(job).collect()}.get(skn)
    assert total is None if after[skn, day].rf_mm is None else total.n_removed == 1
