"""Bucketed spatial joins equal brute force; grid operators match hand-worked cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pluvio.functions.columns import EARTH_RADIUS_M, haversine_py
from pluvio.operators import grid as GR
from pluvio.operators import spatial as S
from pluvio.plans.spatial import decluster


def _points(n, seed):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        g = "A" if i % 3 else "B"
        lat = 19.0 + rng.random() * (0.05 if i % 7 == 0 else 1.5)
        lon = -156.0 + rng.random() * 1.5
        pts.append((g, f"s{i:03d}", lat, lon))
    # Odd rows: two stations on the same spot and a lone station in its own group.
    pts.append(("A", "dup1", pts[1][2], pts[1][3]))
    pts.append(("C", "alone", 20.0, -155.0))
    return pts


def brute(pts, k):
    out = {}
    for g, a, la, lo in pts:
        cand = sorted((haversine_py(la, lo, lb, lob), b) for g2, b, lb, lob in pts if g2 == g and b != a)
        out[a] = [b for _, b in cand[:k]]
    return out


@pytest.mark.parametrize("cell", [1e-4, 0.05, 0.5])
def test_nearest_equals_brute_force(spark, cell):
    """Whatever the smallest cell allowed, the ranking equals brute force."""
    pts = _points(120, 7)
    df = spark.createDataFrame(pts, "g string, skn string, lat double, lon double")
    got = S.self_nearest(df, ["g"], 10, min_cell_deg=cell).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.skn, r.rank)):
        by.setdefault(r.skn, []).append(r.other_skn)
    want = brute(pts, 10)
    assert {k: v for k, v in want.items() if v} == by


def test_nearest_distances_are_haversine(spark):
    pts = _points(30, 3)
    df = spark.createDataFrame(pts, "g string, skn string, lat double, lon double")
    where = {p[1]: p for p in pts}
    for r in S.self_nearest(df, ["g"], 3).collect():
        a, b = where[r.skn], where[r.other_skn]
        assert r.dist_m == pytest.approx(haversine_py(a[2], a[3], b[2], b[3]), rel=1e-9, abs=1e-6)


def test_decluster_chains_within_500_m(spark):
    step = math.degrees(1 / EARTH_RADIUS_M)
    rows = [("2024-01-01", f"k{i}", 20.0, -155.0 + m * step / math.cos(math.radians(20.0)), "net")
            for i, m in enumerate([0, 400, 800, 1400])]
    df = spark.createDataFrame(rows, "month string, skn string, lat double, lon double, network string")
    got = {r.skn: (r.cluster_id, r.cluster_size, r.map_data) for r in decluster(df).collect()}
    assert got == {"k0": ("k0", 3, True), "k1": ("k0", 3, False), "k2": ("k0", 3, False), "k3": ("k3", 1, True)}


def test_decluster_priority_list(spark):
    rows = [("m", "a", 20.0, -155.0, "Low"), ("m", "b", 20.0, -155.001, "Top"), ("m", "c", 20.0, -155.002, None)]
    df = spark.createDataFrame(rows, "month string, skn string, lat double, lon double, network string")
    got = {r.skn: r.map_data for r in decluster(df, priority=["Top", "Low"]).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_terrain_of_a_plane(spark):
    spec = GR.GridSpec("t", 0.0, 1.0, 250 / 111320.0, 250 / 110574.0, 5, 5, "EPSG:4326")
    rows = [(r, c, 0.0, 10.0 * c) for r in range(5) for c in range(5)]
    df = spark.createDataFrame(rows, "cell_row int, cell_col int, lat double, v double")
    got = {(r.cell_row, r.cell_col): r for r in GR.terrain(df, spec).collect()}
    assert set(got) == {(r, c) for r in range(1, 4) for c in range(1, 4)}
    centre = got[(2, 2)]
    assert centre.slope_deg == pytest.approx(2.2906, abs=1e-4)
    assert centre.roughness == pytest.approx(20.0)
    assert centre.tri == pytest.approx(7.5)
    assert centre.curvature == pytest.approx(0.0, abs=1e-9)
    assert got[(1, 1)].curvature is None


def test_mosaic_takes_maximum(spark):
    spec = GR.GridSpec("t", 0.0, 1.0, 0.1, 0.1, 10, 10, "EPSG:4326")
    rows = [("A", 1, 1, 5.0), ("B", 1, 1, 7.0), ("A", 2, 3, 1.0)]
    df = spark.createDataFrame(rows, "region string, cell_row int, cell_col int, value double")
    got = {(r.cell_row, r.cell_col): (r.cell_id, r.value, r.n_regions) for r in GR.mosaic(df, spec).collect()}
    assert got == {(1, 1): (11, 7.0, 2), (2, 3): (23, 1.0, 1)}


def test_sample_grid_drops_points_off_land(spark):
    spec = GR.GridSpec("t", 0.0, 1.0, 0.5, 0.5, 2, 2, "EPSG:4326")
    cells = spark.createDataFrame([(0, "R", 0, 0)], "cell_id long, region string, cell_row int, cell_col int")
    pts = spark.createDataFrame([("in", 0.9, 0.1), ("sea", 0.1, 0.9), ("out", 0.9, 3.0)], "skn string, lat double, lon double")
    assert [r.skn for r in GR.sample_grid(pts, cells, spec).collect()] == ["in"]
    assert F is not None


def test_components_of_a_long_chain_in_few_rounds(spark):
    """A chain of 300 nodes, with edges listed in shuffled order, ends as one component labelled by its smallest node."""
    import random

    n = 300
    ids = [f"n{i:03d}" for i in range(n)]
    order = list(range(n))
    random.Random(5).shuffle(order)
    nodes = spark.createDataFrame([("g", ids[i]) for i in order], "month string, node string")
    edges = spark.createDataFrame([("g", ids[order[i]], ids[order[i + 1]]) for i in range(n - 1)], "month string, a string, b string")
    # A second group: two separate pairs.
    nodes = nodes.unionByName(spark.createDataFrame([("h", "x1"), ("h", "x2"), ("h", "y1"), ("h", "y2")], "month string, node string"))
    edges = edges.unionByName(spark.createDataFrame([("h", "x2", "x1"), ("h", "y1", "y2")], "month string, a string, b string"))
    got = {(r.month, r.node): r.label for r in S.connected_components(nodes, edges, ["month"], max_rounds=30).collect()}
    want_chain = min(ids)
    assert all(got[("g", i)] == want_chain for i in ids)
    assert got[("h", "x2")] == "x1" and got[("h", "y2")] == "y1"
