"""Neighbour features and iterative outlier screening of daily values.

Screening works per region and day. Each round takes every station's ten
nearest reporting neighbours within the current set, scores the stations,
and removes only the most suspect one if it is flagged. A removal changes the
scores of the few stations near it, so the rounds of a region-day are replayed
in one go from scores that are kept; see ``screen``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import EARTH_RADIUS_M, rain_percentile
from pluvio.operators.spatial import self_nearest
from pluvio.session import cut_lineage

K_NEIGHBOURS = 10
MIN_STATIONS = 11
WET_MONTHS = (5, 6, 7, 8, 9, 10)


def with_percentiles(points: DataFrame, value: str = "rf_mm") -> DataFrame:
    """Annual and half-year climatological percentiles of a value.

    ``points`` carries the station cell's log-normal parameters (``ann_*``,
    ``wet_*``, ``dry_*``); May to October use the wet half-year.
    """
    wet = F.month("obs_date").isin(*WET_MONTHS)
    season = [F.when(wet, F.col(f"wet_{p}")).otherwise(F.col(f"dry_{p}")) for p in ("meanlog", "sdlog", "pop")]
    return points.withColumn("ann_pct", rain_percentile(value, "ann_meanlog", "ann_sdlog", "ann_pop")).withColumn(
        "season_pct", rain_percentile(F.col(value), *season)
    )


FEATURE_COLUMNS = ["rf_mm", "ann_pct", "season_pct"]
NEIGHBOUR_COLUMNS = ["nb_dist_m", "nb_rf_mm", "nb_ann_pct", "nb_season_pct"]
FEATURE_SCHEMA = (
    "region string, obs_date date, skn string, lon double, lat double, rf_mm double, ann_pct double, season_pct double, "
    "nb_dist_m array<double>, nb_rf_mm array<double>, nb_ann_pct array<double>, nb_season_pct array<double>"
)
STEP_SCHEMA = FEATURE_SCHEMA + ", state string, score double, flagged boolean, removed_round int, stuck boolean"
#: Stations in a station's list of the nearest ones of its region, reporting or not; longer where a day needs it.
LISTED_STATIONS = 32


def _with_lists(points: DataFrame) -> DataFrame:
    """Station-days with the nearest stations of their region: found once per station, not once per day."""
    stations = points.select("region", "skn", "lat", "lon").distinct()
    nb = self_nearest(stations, ["region"], LISTED_STATIONS)
    lists = nb.groupBy("region", "skn").agg(F.sort_array(F.collect_list(F.struct("rank", "other_skn", "dist_m"))).alias("_nb"))
    lists = lists.select("region", "skn", F.col("_nb.other_skn").alias("near"), F.col("_nb.dist_m").alias("near_m"))
    return points.select("region", "obs_date", "skn", "lon", "lat", *FEATURE_COLUMNS).join(lists, ["region", "skn"])


def _missing_as_null(features: DataFrame) -> DataFrame:
    """Missing values in arrays from pandas are NaN."""
    return features.withColumns({c: F.transform(c, lambda x: F.when(~F.isnan(x), x)) for c in NEIGHBOUR_COLUMNS})


class _Neighbours:
    """Each station's others of one region-day, nearest first; stations are numbered in the order of their keys."""

    def __init__(self, points: pd.DataFrame, k: int):
        self.k, self.n = k, len(points)
        near = pd.Index(points["skn"]).get_indexer(np.concatenate(points["near"].to_numpy())).reshape(self.n, -1)
        dist = np.concatenate(points["near_m"].to_numpy()).reshape(self.n, -1)
        reports = near >= 0
        ends = np.cumsum(reports.sum(axis=1))[:-1]
        self.near, self.dist = np.split(near[reports], ends), np.split(dist[reports], ends)
        self.lat, self.lon = np.radians(points["lat"].to_numpy(float)), np.radians(points["lon"].to_numpy(float))
        self.live = np.ones(self.n, dtype=bool)
        order = np.argsort(near[reports], kind="stable")
        self._listing = np.split(np.nonzero(reports)[0][order], np.searchsorted(near[reports][order], np.arange(1, self.n)))
        self._more = defaultdict(list)
        if self.n > k:
            # A list with too few reporting stations would miss removals among the station's k nearest.
            for i in np.flatnonzero(reports.sum(axis=1) < k).tolist():
                self.nearest(i)

    def listing(self, i: int) -> list[int]:
        """The stations that have ``i`` in their lists."""
        return self._listing[i].tolist() + self._more[i]

    def nearest(self, i: int) -> tuple[str, np.ndarray, np.ndarray]:
        """The k nearest live stations and their distances, and the places of the removed ones before them as text."""
        while len(at := np.flatnonzero(self.live[self.near[i]])[: self.k]) < self.k:
            self._widen(i)
        gone = np.flatnonzero(~self.live[self.near[i][: at[-1]]])
        return ",".join(map(str, gone)), self.near[i][at], self.dist[i][at]

    def _widen(self, i: int) -> None:
        """Doubles a station's list, removed stations included, so that places in it stay as they are."""
        a = np.sin((self.lat - self.lat[i]) / 2) ** 2
        a += np.cos(self.lat[i]) * np.cos(self.lat) * np.sin((self.lon - self.lon[i]) / 2) ** 2
        dist = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))
        listed = np.zeros(self.n, dtype=bool)
        listed[self.near[i]] = listed[i] = True
        order = np.argsort(dist, kind="stable")
        more = order[~listed[order]][: max(self.k, len(self.near[i]))]
        self.near[i], self.dist[i] = np.append(self.near[i], more), np.append(self.dist[i], dist[more])
        for other in more.tolist():
            self._more[other].append(i)


def _feature_rows(key: tuple, points: pd.DataFrame, cases: list, schema: str) -> pd.DataFrame:
    """Neighbour features of ``cases``: a station of the region-day, its state, its neighbours and their distances."""
    out = points.iloc[[case[0] for case in cases]][["skn", "lon", "lat", *FEATURE_COLUMNS]].reset_index(drop=True)
    out = out.assign(region=key[0], obs_date=key[1], state=[case[1] for case in cases], nb_dist_m=[case[3] for case in cases])
    for c in FEATURE_COLUMNS:
        values = points[c].to_numpy(float)
        out[f"nb_{c}"] = [values[case[2]] for case in cases]
    return out.reindex(columns=[c.split()[0] for c in schema.split(", ")])


def _first_features(key: tuple, points: pd.DataFrame, k: int, schema: str = FEATURE_SCHEMA) -> pd.DataFrame:
    """Neighbour features of all stations of a region-day before any is removed; none with fewer than k others."""
    if len(points) <= k:
        return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")], dtype=object)
    nb = _Neighbours(points, k)
    return _feature_rows(key, points, [(i, *nb.nearest(i)) for i in range(len(points))], schema)


def neighbour_features(points: DataFrame, k: int = K_NEIGHBOURS, own: DataFrame | None = None) -> DataFrame:
    """Own value and percentiles plus those of the k nearest reporting neighbours.

    ``points``: ``region, obs_date, skn, lat, lon, rf_mm, ann_pct, season_pct``,
    one row per reporting station-day; a station stays in one place. ``own`` (default ``points``) supplies
    the rows that receive features, e.g. reviewed values in place of raw ones.
    Only station-days with exactly k neighbours are returned; arrays follow rank.
    """
    keys = ["region", "obs_date"]

    def features(key, stations):
        return _first_features(key, stations.sort_values("skn", ignore_index=True), k)

    g = _missing_as_null(_with_lists(points).groupBy(*keys).applyInPandas(features, FEATURE_SCHEMA))
    if own is not None:
        g = own.select(*keys, "skn", "lon", "lat", *FEATURE_COLUMNS).join(g.select(*keys, "skn", *NEIGHBOUR_COLUMNS), [*keys, "skn"])
    return g.select("skn", "obs_date", "region", "lon", "lat", *FEATURE_COLUMNS, *NEIGHBOUR_COLUMNS)


def rule_scorer(threshold: float = 0.5) -> Callable[[DataFrame], DataFrame]:
    """Score = own seasonal percentile minus the median of the neighbours' (NULL as 0)."""

    def score(features: DataFrame) -> DataFrame:
        nb = F.array_sort(F.transform("nb_season_pct", lambda x: F.coalesce(x, F.lit(0.0))))
        n = F.size(nb)
        median = F.when(
            n % 2 == 0, (F.element_at(nb, (n / 2).cast("int")) + F.element_at(nb, (n / 2 + 1).cast("int"))) / 2
        ).otherwise(F.element_at(nb, ((n + 1) / 2).cast("int")))
        s = F.coalesce(F.col("season_pct"), F.lit(0.0)) - median
        return features.withColumn("score", s).withColumn("flagged", F.col("score") > threshold)

    return score


def _replay(key: tuple, points: pd.DataFrame, known: pd.DataFrame, k: int, min_stations: int) -> pd.DataFrame:
    """The rounds of one region-day, from the scores ``known`` so far.

    A station whose neighbours changed to ones it has no score for keeps its last
    score for the time being. Returns the neighbour features of all such
    cases, with their ``state``; without any, the outcome of every station.
    """
    points = points.sort_values("skn", ignore_index=True)
    n = len(points)
    if n > k and known.empty:
        return _first_features(key, points, k, STEP_SCHEMA)
    nb = _Neighbours(points, k)
    at = pd.Index(points["skn"]).get_indexer(known["skn"]).tolist()
    seen = dict(zip(zip(at, known["state"]), zip(known["score"].tolist(), known["flagged"].tolist())))
    asked: list = []
    current: list = [seen.get((i, ""), (np.nan, False)) for i in range(n)]
    state, removed = [""] * n, [None] * n

    def rank(i: int) -> tuple[float, int]:
        score = current[i][0]
        return (np.inf if np.isnan(score) else -score), i

    order = [rank(i) for i in range(n)]
    heapify(order)
    flags, left, rnd, stuck = sum(bool(flagged) for _, flagged in current), n, 0, False
    while left > k:
        rnd += 1
        while not nb.live[order[0][1]] or order[0] != rank(order[0][1]):
            heappop(order)
        top = order[0][1]
        found = bool(current[top][1])
        left -= found
        go_on = flags >= 2 and (rnd == 1 or left > min_stations)
        if not found:
            stuck = go_on
            break
        removed[top], nb.live[top] = rnd, False
        flags -= 1
        if not go_on or left <= k:
            break
        for i in nb.listing(top):
            if not nb.live[i]:
                continue
            now, others, dist = nb.nearest(i)
            if now == state[i]:
                continue
            state[i] = now
            if (i, now) not in seen:
                asked.append((i, now, others, dist))
                continue
            flags += bool(seen[i, now][1]) - bool(current[i][1])
            current[i] = seen[i, now]
            heappush(order, rank(i))
    if asked:
        return _feature_rows(key, points, asked, STEP_SCHEMA)
    out = points[["skn"]].assign(region=key[0], obs_date=key[1], score=[score for score, _ in current], stuck=stuck)
    out = out.assign(state=None, **dict.fromkeys(NEIGHBOUR_COLUMNS), removed_round=pd.array(removed, dtype="Int32"))
    out["flagged"] = [flagged for _, flagged in current] if seen else None
    return out.reindex(columns=[c.split()[0] for c in STEP_SCHEMA.split(", ")])


def screen(
    points: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    min_stations: int = MIN_STATIONS,
    k: int = K_NEIGHBOURS,
) -> tuple[DataFrame, DataFrame]:
    """Iterative per region-day removal of the most suspect flagged station.

    ``scorer`` maps neighbour features to rows with ``score`` and ``flagged``,
    each from its own row alone, and keeps other columns;
    higher scores are more suspect. Round 1 scores every group of at least
    ``min_stations``; a round removes the top-scored station if flagged, and the
    group goes on while another station was flagged, except that from round 2
    it stops once ``min_stations`` or fewer remain.

    A region-day with many stations has many rounds, so they are not Spark jobs
    of their own. Each pass replays all rounds of every unsettled region-day from the
    scores known so far and lists the changed neighbourhoods that it met without
    a score; these are scored together. A region-day is settled once its replay
    met none. The passes follow from how removals near one another
    interact, not from the number of stations.

    Returns ``(result, stopped)``: one row per starting station-day with
    ``status`` ('removed', 'kept', 'unscored'), last ``score`` and ``flagged``,
    and ``removed_round``; and the region-days that ended with flagged stations
    because the most suspect one was not flagged.
    """
    keys = ["region", "obs_date"]
    points = cut_lineage(points)
    sizes = points.groupBy(*keys).agg(F.count("*").alias("_n0"))
    active = points.join(sizes.where(F.col("_n0") >= min_stations), keys, "left_semi")
    active = cut_lineage(_with_lists(active))

    def replay(key, stations, known):
        return _replay(key, stations, known, k, min_stations)

    spark = points.sparkSession
    known = spark.createDataFrame([], "region string, obs_date date, skn string, state string, score double, flagged boolean")
    unsettled, settled = active, spark.createDataFrame([], STEP_SCHEMA)
    while True:
        step = unsettled.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInPandas(replay, STEP_SCHEMA)
        step = cut_lineage(step)
        settled = settled.unionByName(step.where("state is null"))
        asked = step.where("state is not null")
        if asked.isEmpty():
            break
        asked = _missing_as_null(asked.drop("score", "flagged", "removed_round", "stuck"))
        scored = cut_lineage(scorer(asked).select(*known.columns))
        groups = F.broadcast(scored.select(*keys).distinct())
        known = known.unionByName(scored).join(groups, keys, "left_semi")
        unsettled = active.join(groups, keys, "left_semi")
    stopped = settled.where("stuck").select(*keys).distinct()
    last = settled.select(*keys, "skn", "score", "flagged", "removed_round")
    out = points.join(sizes, keys).join(last, [*keys, "skn"], "left")
    status = (
        F.when(F.col("removed_round").isNotNull(), "removed")
        .when(F.col("flagged").isNull(), "unscored")
        .otherwise("kept")
    )
    return out.select("skn", "obs_date", "region", "rf_mm", status.alias("status"), "score", "flagged", "removed_round"), stopped
