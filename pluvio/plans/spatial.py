"""Spatial jobs: grid lookups, neighbour features, screening, declustering and terrain."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators import classifier as CL
from pluvio.operators import grid as GR
from pluvio.operators import screening as SC
from pluvio.operators import spatial as S
from pluvio.plans.feeds import feeds_for_days
from pluvio.plans.fill import DEFAULT_MONTHS, Monthly
from pluvio.plans.network import Network
from pluvio.session import cut_lineage

GRID_PARAMS = [
    "ann_meanlog", "ann_sdlog", "ann_pop", "wet_meanlog", "wet_sdlog", "wet_pop", "dry_meanlog", "dry_sdlog", "dry_pop",
]
DECLUSTER_RADIUS_M = 500.0
NEAR_STATION_M = 1000.0
#: Adds ``score`` and ``flagged`` to neighbour features.
Scorer = Callable[[DataFrame], DataFrame]


class Spatial(Monthly):
    """Monthly views plus station cells and per-day reporting points.

    With ``screened`` the values that outlier screening removes become gaps
    before filling, so they reach neither totals nor maps, and never donate.
    ``scorer`` tells suspect values (default: the percentile rule); see ``forest_scorer``.
    """

    def __init__(self, *args, screened: bool = False, scorer: Scorer | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self.screened = screened
        self.scorer = scorer or SC.rule_scorer()
        self._kpoints: dict = {}

    @cached_property
    def screening(self) -> DataFrame:
        """Every reporting station-day of the job's months with its score and whether it is removed."""
        months = [first for first, _ in self.bounds]
        points = self._located(self.reporting().where(F.trunc("obs_date", "month").isin(months)))
        return cut_lineage(SC.screen(points, self.scorer)[0])

    @cached_property
    def removed(self) -> DataFrame:
        """Station-days of the job's months that screening removes."""
        return self.screening.where("status = 'removed'").select("skn", "obs_date")

    @cached_property
    def values(self) -> DataFrame:
        return self.capped.join(self.removed, ["skn", "obs_date"], "left_anti") if self.screened else self.capped

    @cached_property
    def spec(self) -> GR.GridSpec:
        return self.t.grid_spec

    @cached_property
    def station_cells(self) -> DataFrame:
        pts = self.stations.select("skn", "lon", "lat")
        cells = self.t["grid_cells"].select("cell_id", "region", "cell_row", "cell_col", "clim_mm", *GRID_PARAMS)
        s = GR.sample_grid(pts, cells, self.spec)
        return s.select("skn", "cell_id", F.col("region").alias("cell_region"), "clim_mm", *GRID_PARAMS)

    @cached_property
    def points(self) -> DataFrame:
        """Reporting station-days with coordinates and climatological percentiles, stored once."""
        return cut_lineage(self._located(self.reporting()))

    def _located(self, reporting: DataFrame) -> DataFrame:
        rep = reporting.join(self.stations.select("skn", "lat", "lon"), "skn")
        rep = rep.join(self.station_cells.select("skn", *GRID_PARAMS), "skn", "left")
        return SC.with_percentiles(rep).select("region", "obs_date", "skn", "lat", "lon", "rf_mm", "ann_pct", "season_pct")

    def reporting_points(self) -> DataFrame:
        return self.points

    def declustered(self, priority: list[str] | None = None) -> DataFrame:
        pts = self.totals().select("month", "skn").join(self.stations.select("skn", "lat", "lon", "network"), "skn")
        return decluster(pts, DECLUSTER_RADIUS_M, priority or [])

    def kriging_points(self, priority: list[str] | None = None) -> DataFrame:
        """Kriging input points (stored once per job and mapping priority)."""
        key = tuple(priority or [])
        if key not in self._kpoints:
            self._kpoints[key] = cut_lineage(self._kriging_points(priority))
        return self._kpoints[key]

    def _kriging_points(self, priority: list[str] | None = None) -> DataFrame:
        t = self.totals().join(self.station_cells.select("skn", "cell_region", "clim_mm"), "skn")
        t = t.join(self.stations.select("skn", "lon", "lat"), "skn")
        clim = GR.month_value("clim_mm", F.month("month"))
        clim = F.when(clim == 0, F.lit(0.001)).otherwise(clim)
        t = t.withColumn("clim_mean", clim).withColumn("anom", F.col("rf_mm") / F.col("clim_mean"))
        t = t.withColumn("z", F.log(F.col("anom") + 1))
        flags = self.declustered(priority).select("month", "skn", "map_data")
        return t.join(flags, ["month", "skn"], "left").select(
            "month", "skn", F.col("cell_region").alias("region"), "lon", "lat", "rf_mm", "clim_mean", "anom", "z", "map_data"
        )


def decluster(points: DataFrame, radius_m: float = DECLUSTER_RADIUS_M, priority: list[str] | None = None) -> DataFrame:
    """Group stations of a month closer than ``radius_m``, chaining, and mark one per group.

    ``points``: ``month, skn, lat, lon, network``. The marked station is the one
    whose network comes first in ``priority`` (unlisted or NULL last), then the smallest key.
    """
    priority = priority or []
    edges = S.within_distance(points.select("month", "skn", "lat", "lon"), ["month"], radius_m)
    labels = S.connected_components(points.select("month", F.col("skn").alias("node")), edges, ["month"])
    g = labels.select("month", F.col("node").alias("skn"), F.col("label").alias("cluster_id"))
    g = g.join(points.select("month", "skn", "network"), ["month", "skn"])
    pos = F.array_position(F.array(*[F.lit(p) for p in priority]) if priority else F.array().cast("array<string>"), F.col("network"))
    rank = F.when(F.col("network").isNull() | (pos == 0), F.lit(len(priority) + 1)).otherwise(pos)
    w = Window.partitionBy("month", "cluster_id").orderBy(rank, "skn")
    size = F.count("*").over(Window.partitionBy("month", "cluster_id"))
    return g.select(
        "month", "skn", "cluster_id", size.alias("cluster_size"), (F.row_number().over(w) == 1).alias("map_data")
    )


def station_grid_values(spark: SparkSession, base) -> DataFrame:
    """The land cell holding each station, with its climatology and rain-probability parameters."""
    return Spatial(spark, base).station_cells


def climate_percentiles(spark: SparkSession, base) -> DataFrame:
    """Annual and seasonal climatological percentile of each reviewed daily value."""
    job = Spatial(spark, base)
    rows = job.t["qc_labels"].select("skn", "obs_date", "rf_mm").join(job.station_cells, "skn")
    return SC.with_percentiles(rows).select("skn", "obs_date", "rf_mm", "ann_pct", "season_pct")


def nearest_reporting_neighbours(spark: SparkSession, base, k: int = SC.K_NEIGHBOURS) -> DataFrame:
    """Ten nearest other stations reporting the same day in the same region, per station-day."""
    pts = Spatial(spark, base).reporting_points()
    nb = S.self_nearest(pts.select("region", "obs_date", "skn", "lat", "lon"), ["region", "obs_date"], k)
    return nb.select("skn", "obs_date", "region", "rank", "other_skn", "dist_m")


def neighbour_features(spark: SparkSession, base, k: int = SC.K_NEIGHBOURS) -> DataFrame:
    """Screening features per reporting station-day with exactly ten neighbours."""
    return SC.neighbour_features(Spatial(spark, base).reporting_points(), k)


def rule_screening(spark: SparkSession, base, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    job = base if isinstance(base, Spatial) else Spatial(spark, base)
    return SC.screen(job.reporting_points(), SC.rule_scorer(threshold))


def screen_outliers_with_rule(spark: SparkSession, base, threshold: float = 0.5) -> DataFrame:
    """Iterative per region-day outlier screening with the percentile rule as scorer."""
    return rule_screening(spark, base, threshold)[0]


def screening_summary(spark: SparkSession, base, threshold: float = 0.5) -> DataFrame:
    """Per day: raw, kept and removed station counts of the rule screening, and the removed share."""
    return screening_counts(screen_outliers_with_rule(spark, base, threshold))


def screening_counts(result: DataFrame) -> DataFrame:
    g = result.groupBy("obs_date").agg(
        F.count("*").alias("raw_stations"), F.count_if(F.col("status") == "removed").alias("removed")
    )
    return g.select(
        "obs_date",
        "raw_stations",
        (F.col("raw_stations") - F.col("removed")).alias("kept"),
        "removed",
        F.bround(F.try_divide(F.col("removed").cast("double"), F.col("raw_stations").cast("double")), 3).alias("per_remove"),
    )


def month_end_totals(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Monthly rain per station after outliers became gaps and gaps were filled."""
    return screened_totals(Spatial(spark, base, months, screened=True))


def screened_totals(job: Spatial) -> DataFrame:
    """The job's complete station months, with how many days were filled and how many of those had lost their value."""
    days = job.filled().join(job.removed.withColumn("_removed", F.lit(True)), ["skn", "obs_date"], "left")
    counts = days.groupBy("skn", "month").agg(
        F.count_if("filled").cast("int").alias("n_filled"), F.count("_removed").cast("int").alias("n_removed")
    )
    return job.totals().join(counts, ["skn", "month"]).select("skn", "month", "rf_mm", "n_days", "n_filled", "n_removed")


def on_days(spark: SparkSession, base, days: list | None) -> Spatial:
    """The network's views over some local days only (default: all), from the feed rows that these days need."""
    if not days:
        return Spatial(spark, base)
    dates = [dt.date.fromisoformat(str(d)) for d in days]
    tables = feeds_for_days(Network(spark, base).t, dates)
    totals = Network(spark, tables).provider_daily
    return Spatial(spark, tables, provider_daily={p: df.where(F.col("obs_date").isin(dates)) for p, df in totals.items()})


def nightly_update(spark: SparkSession, base, run_date: str = "2024-02-29") -> DataFrame:
    """The merged values of one local day with their screening status and the value that stays."""
    job = on_days(spark, base, [run_date])
    return screened_days(job, rule_screening(spark, job)[0])


def screened_days(job: Spatial, result: DataFrame) -> DataFrame:
    """Every merged station-day with its status: capped, removed, kept or unscored."""
    day = ["skn", "obs_date"]
    rows = job.merged.join(job.capped.select(*day, "capped"), day).join(job.regions.select("skn", "region"), "skn", "left")
    rows = rows.join(result.select(*day, "status"), day, "left")
    rows = rows.withColumn("status", F.when(F.col("capped"), "capped").otherwise(F.coalesce("status", F.lit("unscored"))))
    stays = F.when(F.col("status").isin("kept", "unscored"), F.col("rf_mm"))
    return rows.select("skn", "obs_date", "region", "rf_mm", "provider", "source_id", "status", stays.alias("screened_mm"))


def decluster_stations(spark: SparkSession, base, months=DEFAULT_MONTHS, priority: list[str] | None = None) -> DataFrame:
    """Stations of each month within 500 m of one another, grouped, with one marked for mapping."""
    return Spatial(spark, base, months).declustered(priority)


def kriging_input_points(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Monthly totals as log anomalies against the cell climatology, with the mapping flag."""
    return Spatial(spark, base, months).kriging_points()


def distance_to_station(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Distance from each land cell to the nearest mapping station of its region, per month."""
    job = Spatial(spark, base, months)
    return cell_distances(job.kriging_points(), job.t["grid_cells"])


def cell_distances(kpoints: DataFrame, cells: DataFrame) -> DataFrame:
    """Nearest mapping station of the cell's region, per month, by the exact bucketed search."""
    stations = kpoints.where("map_data").select("month", "region", F.col("skn").alias("other_skn"), "lat", "lon")
    groups = stations.select("month", "region").distinct()
    q = cells.select("cell_id", "region", "lat", "lon").join(groups, "region")
    q = q.select("month", "region", F.col("cell_id").alias("skn"), "lat", "lon")
    nb = S.nearest(q, stations, ["month", "region"], 1, exclude_self=False)
    return nb.select(
        "month", F.col("skn").alias("cell_id"), "region", "dist_m", (F.col("dist_m") < NEAR_STATION_M).alias("near")
    )


def terrain_layers(spark: SparkSession, base, month: int = 1) -> DataFrame:
    """Slope, roughness, ruggedness and curvature of a monthly climatology surface."""
    t = Network(spark, base).t
    surface = t["grid_cells"].select("cell_row", "cell_col", "lat", GR.month_value("clim_mm", month).alias("v"))
    out = GR.terrain(surface, t.grid_spec)
    ncol = t.grid_spec.ncol
    return out.select(
        (F.col("cell_row").cast("long") * ncol + F.col("cell_col")).alias("cell_id"), "slope_deg", "roughness", "tri", "curvature"
    )


def mosaic_grids(spark: SparkSession, base, month: int = 1) -> DataFrame:
    """Per-region layers of a month's climatology joined into one statewide layer."""
    t = Network(spark, base).t
    layers = t["grid_cells"].select("region", "cell_row", "cell_col", GR.month_value("clim_mm", month).alias("value"))
    return GR.mosaic(layers, t.grid_spec)


def labelled_features(job: Spatial) -> DataFrame:
    """Reviewed station-days with neighbour features, the station's own value replaced by the reviewed one."""
    labels = job.t["qc_labels"].select("skn", "obs_date", F.col("rf_mm").alias("label_mm"), "is_bad").distinct()
    # Only region-days with a reviewed station need neighbours.
    reviewed = labels.join(job.regions, "skn").select("region", "obs_date").distinct()
    points = cut_lineage(job._located(job.reporting().join(reviewed, ["region", "obs_date"], "left_semi")))
    rows = SC.neighbour_features(points).join(labels, ["skn", "obs_date"]).join(job.station_cells.select("skn", *GRID_PARAMS), "skn", "left")
    rows = SC.with_percentiles(rows.withColumn("rf_mm", F.col("label_mm")))
    return CL.flatten(rows).withColumn("value_class", CL.value_class("rf_mm"))


def train_qc_classifier(spark: SparkSession, base, model_dir: str | None = None) -> DataFrame:
    """Out-of-fold bad-value probabilities of the reviewed station-days, per region and value class.

    With ``model_dir`` the final per-group forests are saved there as well, with the rows they learned from.
    """
    job = Spatial(spark, base)
    rows = labelled_features(job)
    if model_dir:
        CL.fit_forests(rows, model_dir=model_dir)
    return CL.out_of_fold(rows)


def qc_forests(job: Spatial, model_dir: str | None) -> DataFrame:
    """The forests that ``train_qc_classifier`` saved in ``model_dir``, or newly trained ones without it."""
    return CL.load_forests(job.spark, model_dir) if model_dir else CL.fit_forests(labelled_features(job))


def forest_scorer(forests: DataFrame) -> Scorer:
    """Scores neighbour features with trained forests."""
    forests = cut_lineage(forests)
    return lambda features: CL.score(features, forests)


def score_station_days(spark: SparkSession, base, model_dir: str | None = None) -> DataFrame:
    """Bad-value probability and flag for every reporting station-day with ten neighbours, by saved or new forests."""
    job = Spatial(spark, base)
    scored = CL.score(SC.neighbour_features(job.reporting_points()), qc_forests(job, model_dir))
    return scored.select("skn", "obs_date", "region", "rf_mm", "value_class", "p_bad", "flagged")


def screen_daily_outliers(spark: SparkSession, base, model_dir: str | None = None) -> DataFrame:
    """Iterative per region-day removal of the most suspect station, scored by saved or new forests."""
    job = Spatial(spark, base)
    return SC.screen(job.reporting_points(), forest_scorer(qc_forests(job, model_dir)))[0]
