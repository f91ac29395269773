"""Iterative screening: hand-worked stopping rules and a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pluvio.functions.columns import haversine_py
from pluvio.operators import screening as SC

DAY = dt.date(2024, 1, 10)
SCHEMA = "region string, obs_date date, skn string, lat double, lon double, rf_mm double, ann_pct double, season_pct double"


def _points(spark, n, seed=1, region="R"):
    rng = random.Random(seed)
    rows = [(region, DAY, f"s{i:02d}", 20 + rng.random(), -156 + rng.random(), rng.random() * 10, rng.random(), rng.random())
            for i in range(n)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def flag_all(feats):
    return feats.withColumn("score", F.lit(1.0) + F.col("season_pct")).withColumn("flagged", F.lit(True))


def test_group_ends_when_its_most_suspect_station_is_not_flagged(spark):
    _, pts = _points(spark, 13)
    top = F.col("skn") == "s00"
    res, stopped = SC.screen(pts, lambda f: f.withColumn("score", F.when(top, 2.0).otherwise(1.0)).withColumn("flagged", ~top))
    assert stopped.count() == 1 and res.where("status = 'removed'").count() == 0


def test_twelve_stations_all_flagged_remove_two(spark):
    _, pts = _points(spark, 12)
    res, stopped = SC.screen(pts, flag_all)
    status = [r.status for r in res.collect()]
    assert status.count("removed") == 2 and status.count("kept") == 10 and stopped.count() == 0


def test_small_groups_pass_unscored(spark):
    _, pts = _points(spark, 10)
    res, _ = SC.screen(pts, flag_all)
    assert {r.status for r in res.collect()} == {"unscored"}


def _median(xs):
    s = sorted(xs)
    return (s[4] + s[5]) / 2


def brute_screen(rows, threshold=0.5):
    """Straight replay of the rule screening on one region-day."""
    live = {r[2]: r for r in rows}
    last, removed, rnd = {}, {}, 0
    if len(live) < 11:
        return {k: ("unscored", None) for k in live}
    while True:
        rnd += 1
        scores = {}
        for k, r in live.items():
            others = sorted((haversine_py(r[3], r[4], o[3], o[4]), o[2]) for o in live.values() if o[2] != k)
            if len(others) < 10:
                continue
            nb = [live[o][7] for _, o in others[:10]]
            scores[k] = r[7] - _median(nb)
        if not scores:
            break
        for k, s in scores.items():
            last[k] = s
        flagged = [k for k, s in scores.items() if s > threshold]
        if not flagged:
            break
        top = sorted(scores, key=lambda k: (-scores[k], k))[0]
        removed[top] = rnd
        del live[top]
        if len(flagged) < 2 or (rnd >= 2 and len(live) <= 11):
            break
    return {k: ("removed" if k in removed else "kept", last.get(k)) for k in {r[2] for r in rows}}


def test_rule_screening_equals_replay(spark):
    rows, _ = _points(spark, 18, seed=5)
    # Odd rows: three stations with extreme seasonal percentiles, one NULL percentile.
    rows = [r if i not in (2, 7, 11) else r[:7] + (0.999,) for i, r in enumerate(rows)]
    rows = [r if i != 4 else r[:7] + (None,) for i, r in enumerate(rows)]
    rows = [r[:7] + (r[7] if r[7] is None or r[7] > 0.9 else r[7] * 0.3,) for r in rows]
    pts = spark.createDataFrame(rows, SCHEMA)
    res, _ = SC.screen(pts, SC.rule_scorer(0.5))
    got = {r.skn: (r.status, r.score) for r in res.collect()}
    filled = [r[:7] + (0.0 if r[7] is None else r[7],) for r in rows]
    want = brute_screen(filled)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k, (_, s) in want.items():
        assert got[k][1] is None if s is None else abs(got[k][1] - s) < 1e-9


def test_features_need_ten_neighbours(spark):
    """A region-day of ten stations gives no features; one of twelve gives those of its nearest, by brute force."""
    few, rows = _points(spark, 10, region="Q")[0], _points(spark, 12, seed=2)[0]
    rows[3] = (*rows[3][:7], None)
    got = {r.skn: r for r in SC.neighbour_features(spark.createDataFrame(few + rows, SCHEMA)).collect()}
    assert len(got) == 12 and {r.region for r in got.values()} == {"R"}
    for a in rows:
        near = sorted((haversine_py(a[3], a[4], b[3], b[4]), b[2], b[7]) for b in rows if b[2] != a[2])[:10]
        assert got[a[2]].nb_dist_m == pytest.approx([d for d, _, _ in near]) and got[a[2]].nb_season_pct == [p for _, _, p in near]


def test_many_removals_need_few_scorings(spark):
    """Outliers all over a region-day, some side by side, go as in the replay, without a job for each of them."""
    rows, _ = _points(spark, 90, seed=9)
    wet = set(range(0, 90, 4)) | {1, 2, 3, 5}
    rows = [(*r[:2], f"s{i:03d}", *r[3:7], 0.8 + r[7] * 0.2 if i in wet else r[7] * 0.3) for i, r in enumerate(rows)]
    scorings = []

    def scorer(features):
        scorings.append(1)
        return SC.rule_scorer(0.5)(features)

    res, _ = SC.screen(spark.createDataFrame(rows, SCHEMA), scorer)
    got = {r.skn: (r.status, r.score) for r in res.collect()}
    want = brute_screen(rows)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: v[1] for k, v in want.items()})
    assert len(scorings) < 12 < [status for status, _ in got.values()].count("removed")


def test_neighbours_beyond_a_stations_list(spark, monkeypatch):
    """A list too short for a day, or emptied by removals, is continued; the outcome is that of the replay."""
    monkeypatch.setattr(SC, "LISTED_STATIONS", 4)
    rows, _ = _points(spark, 30, seed=4)
    rows = [(*r[:7], 0.9 + r[7] * 0.1 if i < 12 else r[7] * 0.2) for i, r in enumerate(rows)]
    res, _ = SC.screen(spark.createDataFrame(rows, SCHEMA), SC.rule_scorer(0.5))
    got, want = {r.skn: (r.status, r.score) for r in res.collect()}, brute_screen(rows)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: v[1] for k, v in want.items()})
