"""Normal-ratio filling and donor statistics on rows built by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from pluvio.operators import gapfill as G

D = dt.date(2024, 2, 5)
M = dt.date(2024, 2, 1)
CAL = "month date, as_of date, skn string, obs_date date, rf_mm double"


def _fill(spark, donors, dry_below=None):
    cal = spark.createDataFrame([(M, dt.date(2024, 2, 29), "T", D, None), (M, dt.date(2024, 2, 29), "T", D + dt.timedelta(1), 4.0)], CAL)
    don = spark.createDataFrame(
        [("T", f"d{i}", 0.9 - 0.1 * i, ratio) for i, (ratio, _) in enumerate(donors)],
        "target_skn string, donor_skn string, spearman double, ratio double",
    )
    obs = spark.createDataFrame([(f"d{i}", D, mm) for i, (_, mm) in enumerate(donors)], "skn string, obs_date date, rf_mm double")
    rows = {r.obs_date: r for r in G.fill_gaps(cal, don, obs, dry_below=dry_below).collect()}
    return rows


def test_first_three_reporting_donors(spark):
    rows = _fill(spark, [(1.0, None), (2.0, 5.0), (1.0, 8.0), (0.5, 12.0), (1.0, 99.0)])
    assert rows[D].rf_mm == pytest.approx(8.0) and rows[D].filled and rows[D].n_donors == 3
    assert rows[D + dt.timedelta(1)].rf_mm == 4.0 and not rows[D + dt.timedelta(1)].filled


def test_dry_below_option(spark):
    assert _fill(spark, [(1.0, 0.1), (1.0, 5.9)])[D].rf_mm == pytest.approx(3.0)
    assert _fill(spark, [(1.0, 0.1), (1.0, 5.9)], dry_below=0.15)[D].rf_mm == 0.0


def test_no_donor_leaves_gap_and_empty_station_drops(spark):
    cal = spark.createDataFrame([(M, M, "E", M, None)], CAL)
    don = spark.createDataFrame([], "target_skn string, donor_skn string, spearman double, ratio double")
    obs = spark.createDataFrame([], "skn string, obs_date date, rf_mm double")
    assert G.fill_gaps(cal, don, obs).count() == 0


def test_donor_statistics_spearman_with_ties(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    t = [0.0, 0.0, 1.0, 3.0, 2.0, 5.0]
    d = [0.0, 1.0, 1.0, 2.0, 4.0, 6.0]
    vals = [("t", day, a) for day, a in zip(days, t)] + [("d", day, b) for day, b in zip(days, d)]
    values = spark.createDataFrame(vals, "skn string, obs_date date, rf_mm double")
    pairs = spark.createDataFrame([("t", "d")], "target_skn string, donor_skn string")
    r = G.donor_statistics(pairs, values).first()
    import numpy as np

    def avg_rank(x):
        order = np.argsort(x, kind="mergesort")
        ranks = np.empty(len(x))
        ranks[order] = np.arange(1, len(x) + 1)
        for v in set(x):
            idx = [i for i, y in enumerate(x) if y == v]
            ranks[idx] = ranks[idx].mean()
        return ranks

    expect = np.corrcoef(avg_rank(t), avg_rank(d))[0, 1]
    assert r.n_shared == 6 and r.spearman == pytest.approx(expect)
    assert r.ratio == pytest.approx(sum(t) / sum(d)) and r.passes is False
