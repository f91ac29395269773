"""Exact spatial joins without all-pairs products.

``nearest`` finds the k nearest data points of every query point within the
same group (region, or region and day) by bucketing coordinates into square
cells and joining each query point with the 3 × 3 block of cells around it.
A query point is settled once its k-th distance is strictly below a proven
lower bound on the distance to anything outside the block, or once it has
seen its whole group; unsettled points retry with cells three times wider.
The answer equals the brute-force ranking, while the work per point stays
proportional to the local density instead of the group size.

``within_distance`` uses the same cells for fixed-radius links (declustering).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import EARTH_RADIUS_M, haversine_m
from pluvio.session import cut_lineage


def _cells(df: DataFrame, size) -> DataFrame:
    return df.withColumn("_cx", F.floor(F.col("lon") / size)).withColumn("_cy", F.floor(F.col("lat") / size))


def _block_lower_bound(size) -> F.Column:
    """Lower bound in metres on the distance from a query point to any point outside its 3 × 3 block.

    With margins dphi, dlam (radians) from the point to the block's edges, any
    outside point differs by at least dphi in latitude, or else lies within
    |phi| + dphi of the equator and differs by at least dlam in longitude, so
    hav(d/R) >= cos(phi) cos(|phi| + dphi) hav(dlam).
    """
    lat, lon = F.col("lat"), F.col("lon")
    lo_x, lo_y = (F.col("_cx") - 1) * size, (F.col("_cy") - 1) * size
    dlam = F.radians(F.least(lon - lo_x, lo_x + 3 * size - lon))
    dphi = F.radians(F.least(lat - lo_y, lo_y + 3 * size - lat))
    phi = F.radians(F.abs(lat))
    cosprod = F.greatest(F.lit(0.0), F.cos(phi) * F.cos(F.least(phi + dphi, F.lit(math.pi / 2))))
    lon_bound = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(cosprod) * F.sin(dlam / 2)))
    return F.least(F.lit(EARTH_RADIUS_M) * dphi, lon_bound)


def nearest(
    query: DataFrame,
    data: DataFrame,
    keys: list[str],
    k: int,
    qid: str = "skn",
    did: str = "other_skn",
    exclude_self: bool = True,
    min_cell_deg: float = 1e-4,
    growth: int = 3,
    max_rounds: int = 40,
) -> DataFrame:
    """k nearest ``data`` points of each ``query`` point in the same ``keys`` group.

    ``query`` has ``keys, qid, lat, lon``; ``data`` has ``keys, did, lat, lon``.
    Returns ``keys, qid, rank, did, dist_m`` ranked by distance, then by ``did``.
    With ``exclude_self`` a point is not its own neighbour (``qid == did``).
    Groups with fewer than k others yield fewer rows.

    Each group starts from its own cell size, chosen so that a circle of one
    cell radius would hold about k + 1 of its data points were they spread
    evenly over their extent (never below ``min_cell_deg``); most points then
    settle in the first round, however dense or sparse the group.
    """
    extent = F.greatest(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon"))
    groups = data.groupBy(*keys).agg(F.count("*").alias("_n"), extent.alias("_span"))
    start = F.greatest(F.col("_span") * F.sqrt(F.lit(float(k + 1)) / (F.lit(math.pi) * F.col("_n"))), F.lit(min_cell_deg))
    groups = groups.select(*keys, (F.col("_n") - 1 if exclude_self else F.col("_n")).alias("_n"), start.alias("_cell"))
    data = cut_lineage(data.select(*keys, did, "lat", "lon").join(groups.select(*keys, "_cell"), keys))
    pending = cut_lineage(query.select(*keys, qid, "lat", "lon").join(groups, keys, "left").fillna(0, ["_n"]))
    settled: list[DataFrame] = []
    scale = 1.0
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    for _ in range(max_rounds):
        size = F.col("_cell") * F.lit(scale)
        q = _cells(pending, size).withColumn("_bound", _block_lower_bound(size))
        probe = q.select("*", F.explode(offsets).alias("_o")).select(
            *keys, qid, "lat", "lon", "_n", "_bound", (F.col("_cx") + F.col("_o.dx")).alias("_bx"),
            (F.col("_cy") + F.col("_o.dy")).alias("_by"),
        )
        d = _cells(data, size).select(
            *keys, did, F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"),
            F.col("_cx").alias("_bx"), F.col("_cy").alias("_by"),
        )
        pairs = probe.join(d, [*keys, "_bx", "_by"])
        if exclude_self:
            pairs = pairs.where(F.col(qid) != F.col(did))
        pairs = pairs.withColumn("dist_m", haversine_m("lat", "lon", "_dlat", "_dlon"))
        w = Window.partitionBy(*keys, qid).orderBy("dist_m", did)
        ranked = pairs.withColumn("rank", F.row_number().over(w)).withColumn(
            "_seen", F.count("*").over(Window.partitionBy(*keys, qid))
        )
        top = ranked.where(F.col("rank") <= k)
        kth = F.max(F.when(F.col("rank") == k, F.col("dist_m"))).over(Window.partitionBy(*keys, qid))
        top = top.withColumn("_kth", kth)
        done_cond = (F.col("_seen") >= F.col("_n")) | (F.col("_kth") < F.col("_bound"))
        top = cut_lineage(top.withColumn("_done", done_cond))
        settled.append(top.where("_done").select(*keys, qid, F.col("rank").cast("int"), did, "dist_m"))
        done_ids = top.where("_done").select(*keys, qid).distinct()
        # Query points with no candidate at all in their block are unsettled unless their group is empty.
        nxt = pending.join(done_ids, [*keys, qid], "left_anti").where(F.col("_n") > 0)
        pending = cut_lineage(nxt)
        if pending.isEmpty():
            break
        scale *= growth
    else:
        raise RuntimeError("nearest: points left unsettled after max_rounds; raise growth")
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def self_nearest(points: DataFrame, keys: list[str], k: int, min_cell_deg: float = 1e-4) -> DataFrame:
    """k nearest other points of each point in its group; ``points`` has ``keys, skn, lat, lon``."""
    data = points.select(*keys, F.col("skn").alias("other_skn"), "lat", "lon")
    return nearest(points, data, keys, k, min_cell_deg=min_cell_deg)


def within_distance(points: DataFrame, keys: list[str], radius_m: float, id_col: str = "skn") -> DataFrame:
    """Unordered pairs of points in the same group closer than ``radius_m`` (strictly).

    Cells are at least the radius wide in both directions, so a 3 × 3 block holds every partner.
    """
    # Cell width in degrees such that, at the highest latitude present, a cell
    # spans at least the radius east-west (and therefore also north-south).
    max_lat = points.agg(F.max(F.abs("lat")).alias("m")).first()["m"] or 0.0
    size = math.degrees(radius_m / EARTH_RADIUS_M) / max(math.cos(math.radians(min(max_lat + 1, 89.0))), 1e-6) * 1.0001
    p = _cells(points.select(*keys, id_col, "lat", "lon"), size)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = p.select("*", F.explode(offsets).alias("_o")).select(
        *keys, id_col, "lat", "lon", (F.col("_cx") + F.col("_o.dx")).alias("_bx"), (F.col("_cy") + F.col("_o.dy")).alias("_by")
    )
    other = p.select(
        *keys, F.col(id_col).alias("other"), F.col("lat").alias("_olat"), F.col("lon").alias("_olon"),
        F.col("_cx").alias("_bx"), F.col("_cy").alias("_by"),
    )
    pairs = probe.join(other, [*keys, "_bx", "_by"]).where(F.col(id_col) < F.col("other"))
    pairs = pairs.withColumn("dist_m", haversine_m("lat", "lon", "_olat", "_olon"))
    return pairs.where(F.col("dist_m") < radius_m).select(*keys, F.col(id_col).alias("a"), F.col("other").alias("b"), "dist_m")


def _undirected(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Both directions of each pair, without self-loops or repeats."""
    flipped = pairs.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(flipped).where(F.col("a") != F.col("b")).distinct()


def _star_step(edges: DataFrame, keys: list[str], large: bool) -> DataFrame:
    """One large-star or small-star step (Kiveris et al., 2014) on directed edge pairs ``a → b``.

    Large-star links every larger neighbour of a node to the smallest node of
    its closed neighbourhood; small-star links a node and its smaller
    neighbours to the smallest of them. Components are preserved.
    """
    if large:
        lowest = edges.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = edges.where(F.col("b") > F.col("a")).join(lowest, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        smaller = edges.where(F.col("b") <= F.col("a"))
        lowest = smaller.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = smaller.join(lowest, [*keys, "a"]).select(*keys, "b", "m").select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
        out = out.unionByName(lowest.select(*keys, "a", F.col("m").alias("b")))
    return _undirected(out, keys)


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int = 200) -> DataFrame:
    """Connected components per group by alternating large-star and small-star steps.

    ``nodes`` has ``keys, node``; ``edges`` has ``keys, a, b``. Returns
    ``keys, node, label`` with label the smallest node of the component.
    Each step is a grouped minimum per node and a join back to the edges, so
    no node's neighbours are gathered in one place; the number of rounds grows
    with the square of the logarithm of the component size, not with its
    diameter. Lineage is cut every round; the loop stops when the edges no
    longer change, when every component is a star around its smallest node.
    """
    current = cut_lineage(_undirected(edges.select(*keys, "a", "b"), keys))
    for _ in range(max_rounds):
        nxt = cut_lineage(_star_step(_star_step(current, keys, large=True), keys, large=False))
        # Both edge sets are distinct, so they are equal when neither has a pair the other lacks.
        same = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected_components: edges still changing after max_rounds")
    centre = current.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
    out = nodes.select(*keys, "node").join(centre.withColumnRenamed("a", "node"), [*keys, "node"], "left")
    return out.select(*keys, "node", F.coalesce("label", "node").alias("label"))
