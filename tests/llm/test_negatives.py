"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import negatives
from pluvio.llm.negatives import SortedLists, best, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows: list[tuple]) -> set[tuple]:
    ok = [(i, [int(np.floor(256 * x)) for x in v], lab) for i, v, lab, _ in rows if None not in (v, lab) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, vector, label in ok:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, v, lab in ok)
        positives = [(i, -s) for s, i, lab in scored if lab == label and i != a][:5]
        for positive, score in positives:
            near = [(i, -s) for s, i, lab in scored if lab != label and 30 * score <= -100 * s <= 90 * score][:10]
            out |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_search_of_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(5)
    # Few distinct values give many ties.
    rows = [(i, (rng.integers(-3, 6, 6) / 4).tolist(), int(rng.integers(0, 3)), "x") for i in range(300)]
    rows += [(1000, None, 1, "x"), (1010, [1.0] * 6, None, "x"), (1020, [1.0, None], 1, "x"), (1030, [float("nan")] * 6, 1, "x"), (1040, [float("inf")] * 6, 1, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_odd_tables(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), anchors).collect() == []
    huge = [(i, [1e30, 1.0][: 1 + i % 2], i % 2, "x") for i in range(12)]
    found = mine_hard_negatives(spark.createDataFrame(huge, SCHEMA), anchors).collect()
    assert {r.positive_score for r in found} <= {negatives.LARGEST}


def test_reading_stops_early_and_finds_the_same():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(20_000, 4)) * 100)
    anchor, read = np.array([90.0, -3, 0, 1]), 0
    for rows, _, threshold in SortedLists(vectors).read(anchor):
        read += len(rows)
        if threshold is not None and threshold < np.sort(vectors @ anchor)[-10]:
            break
    assert read < len(vectors) / 4
    ids = np.arange(len(vectors))
    ((places, scores),) = best(SortedLists(vectors), ids, ids >= 0, anchor, [(-(10**9), 10**9)], 10)
    assert places.tolist() == np.lexsort((ids, -(vectors @ anchor)))[:10].tolist()
    assert scores.tolist() == (vectors @ anchor)[places].tolist()
