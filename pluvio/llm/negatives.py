"""Hard negatives for contrastive training, found by the threshold algorithm.

Rows are dealt into blocks. In a block every dimension has its list of rows in
order of their component. An anchor reads each list from the end that its own
component's sign favours, a stretch at a time, and scores rows when it first
meets them. No unread row can score more than the threshold: the sum of the
anchor's components times those where the lists were left. Once the threshold
is below the last score that a search still needs, the rest of the block is
left unread. The best rows of all blocks are merged at the end.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.groups import unit_interval
from pluvio.session import cut_lineage

#: Rows in a block and anchors that meet it at once; together they bound a task's memory.
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 4_096
#: Share of a block's lists read before the threshold is looked at, and again after each stop.
STRETCHES = (1 / 256, 1 / 64, 1 / 16, 1 / 4, 1.0)

#: Scores beyond this are reported as this.
LARGEST = 2**62


class SortedLists:
    """The vectors of a block with one sorted list of rows per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def read(self, anchor: np.ndarray):
        """Yields (rows met for the first time, their scores, threshold) for each stretch; the last threshold is None."""
        n = len(self.vectors)
        seen = np.zeros(n, bool)
        used = np.flatnonzero(anchor)
        up, down = used[anchor[used] < 0], used[anchor[used] > 0]
        start = 0
        for share in STRETCHES:
            end = max(start, min(n, int(np.ceil(n * share))))
            fresh = np.zeros(n, bool)
            if share == 1.0 or end * len(used) >= 2 * n:
                # The lists name more rows than there are, so that all are met.
                fresh[:], end = True, n
            else:
                fresh[self.order[start:end, up]] = True
                fresh[self.order[n - end : n - start, down]] = True
            rows = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            threshold = None
            if end < n:
                threshold = anchor[up] @ self.values[end, up] + anchor[down] @ self.values[n - 1 - end, down]
            # Most of the block is scored faster as a whole.
            scores = (self.vectors @ anchor)[rows] if 2 * len(rows) > n else self.vectors[rows] @ anchor
            yield rows, scores, threshold
            if end == n:
                return
            start = end


def best(lists: SortedLists, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: list[tuple], k: int) -> list[tuple]:
    """For each window (lowest, highest score), places and scores of its first ``k`` allowed rows by score, then id."""
    rows, scores = np.zeros(0, np.int64), np.zeros(0, lists.vectors.dtype)
    for fresh, found, threshold in lists.read(anchor):
        keep = allowed[fresh]
        rows, scores = np.concatenate([rows, fresh[keep]]), np.concatenate([scores, found[keep]])
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        spans = [(np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")) for low, high in windows]
        if threshold is None:
            break
        # A full window needs no score below its last one, and no window needs one below its lowest.
        needed = [scores[a + k - 1] if b - a >= k else low for (a, b), (low, high) in zip(spans, windows) if low <= high]
        if not needed or threshold < min(needed):
            break
    return [(rows[a : min(b, a + k)], scores[a : min(b, a + k)]) for a, b in spans]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column.to_numpy()):
        out[i, : len(vector)] = vector
    return out


def _exact(rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as they are while every score is an exact double, else as 64-bit or unbounded integers."""
    bound = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * max(rows.shape[1], 1)
    if bound < 2**53:
        return rows, anchors
    kind = np.int64 if bound < 2**62 else object
    whole = np.frompyfunc(int, 1, 1)
    return whole(rows).astype(kind), whole(anchors).astype(kind)


def _search(same_label: bool, k: int):
    """Searches one block for many anchors; each anchor has a list of windows named by ``slot``."""

    def work(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor", "slot", "other", "score")}
        if len(anchors) and len(block):
            width = max(max(len(v) for v in t["vector"].to_numpy()) for t in (anchors, block))
            vectors, wanted = _exact(_matrix(block["vector"], width), _matrix(anchors["vector"], width))
            lists, ids, rows, labels = SortedLists(vectors), block["id"].to_numpy(), block["row"].to_numpy(), block["label"].to_numpy()
            for vector, a in zip(wanted, anchors.drop(["vector"]).to_pylist()):
                allowed = (labels == a["label"]) & (rows != a["row"]) if same_label else labels != a["label"]
                windows = list(zip(a["low"], a["high"]))
                for slot, (places, scores) in enumerate(best(lists, ids, allowed, vector, windows, k)):
                    out["anchor"] += [a["row"]] * len(places)
                    out["slot"] += [slot] * len(places)
                    out["other"] += ids[places].tolist()
                    out["score"] += [min(max(int(s), -LARGEST), LARGEST) for s in scores]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return work


def _meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of every anchor's windows: anchor, slot, other, score and rank."""
    blocks, batches = -(-counts[1] // BLOCK_ROWS), -(-counts[0] // BLOCK_ANCHORS)

    def dealt(df: DataFrame, parts: int) -> Column:
        return F.floor(unit_interval(F.col("row"), F.lit(7)) * parts).cast("int")

    left = anchors.withColumn("batch", dealt(anchors, batches)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("block", dealt(rows, blocks)).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    found = left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(
        _search(same_label, k), "anchor long, slot int, other long, score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: str = "0.30",
    most: str = "0.90",
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, rows of other labels that are nearly as close.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. Positives are the first rows of the anchor's
    own label; negatives are the first rows of other labels that score between
    ``least`` and ``most`` (decimal shares) of the positive. Higher scores come
    first, ties by smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part. Shorter vectors count as filled up with zeros. Rows
    that repeat are rows of their own. A positive with a score below zero has no
    negatives. Scores beyond 2**62 count as that. An empty table gives no rows,
    and other columns are not read.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = cut_lineage(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
    )
    columns = ("row", "id", "label", "vector")
    # Columns of their own, as the anchors meet the table that they come from.
    asking, rows = rows.where("is_anchor").select(*[F.col(c).alias(c) for c in columns]), rows.select(*columns)
    counts = max(asking.count(), 1), max(rows.count(), 1)
    everything = asking.withColumns({"low": F.array(F.lit(-LARGEST)), "high": F.array(F.lit(LARGEST))})
    found = _meet(everything, rows, counts, True, positives).withColumn("slot", F.col("rank") - 1)
    score = F.col("score").cast("decimal(20,0)")
    near = cut_lineage(
        found.select(
            "anchor", "slot", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"),
            F.ceil(score * F.lit(Decimal(least))).cast("long").alias("low"),
            F.floor(score * F.lit(Decimal(most))).cast("long").alias("high"),
        )
    )
    windows = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "low", "high"))).alias("w"))
    bounded = asking.join(windows.select(F.col("anchor").alias("row"), F.col("w.low"), F.col("w.high")), "row")
    hard = _meet(bounded, rows, counts, False, negatives)
    return hard.join(near, ["anchor", "slot"]).join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
