"""Monthly jobs: station calendars, gap filling, monthly totals and their checks.

Several months run as one job: the month is a grouping column of every step,
and each month's calendar uses the stations active at that month's run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import gapfill as G
from pluvio.operators import monthly as M
from pluvio.operators import network as N
from pluvio.operators import spatial as S
from pluvio.plans.network import Network
from pluvio.session import cut_lineage

DEFAULT_MONTHS = ("2024-01", "2024-02")
FILL_MONTH = "2024-02"
DONOR_CANDIDATES = 10


class Monthly(Network):
    """Network views plus the calendar, fill and totals of a set of months."""

    def __init__(self, spark: SparkSession, base, months=DEFAULT_MONTHS, as_of=None, dry_below=None, provider_daily=None):
        super().__init__(spark, base, provider_daily)
        self.bounds = N.month_bounds(list(months), as_of)
        self.dry_below = dry_below
        self._filled = None

    def raw_calendar(self) -> DataFrame:
        """Calendar rows carrying the merged (uncapped) value."""
        return N.station_calendar(self.merged, self.state, self.bounds)

    @property
    def values(self) -> DataFrame:
        """The daily values that are filled and that donate: all within range."""
        return self.capped

    def calendar(self) -> DataFrame:
        """Calendar rows carrying the value to keep, or a gap to fill."""
        return N.station_calendar(self.values, self.state, self.bounds, reported=self.merged)

    def filled(self) -> DataFrame:
        """The filled month table, stored once per job."""
        if self._filled is None:
            self._filled = cut_lineage(
                G.fill_gaps(self.calendar(), self.t["gap_donors"], self.values, dry_below=self.dry_below)
            )
        return self._filled

    def totals(self) -> DataFrame:
        return M.monthly_totals(self.filled())

    def region_files(self, totals: DataFrame | None = None) -> DataFrame:
        """Monthly totals (default: this job's) with region and station metadata."""
        regions = self.regions.where(F.col("region").isNotNull()).select("skn", "region")
        meta = self.stations.select("skn", "station_name", "lat", "lon")
        return (
            (self.totals() if totals is None else totals)
            .join(regions, "skn")
            .join(meta, "skn", "left")
            .select("region", "skn", "month", "station_name", "lat", "lon", "rf_mm")
        )


def gap_fill_daily(spark: SparkSession, base, month: str = FILL_MONTH, as_of=None, dry_below=None) -> DataFrame:
    """Fill each missing station-day of the month from up to three correlated donors."""
    out = Monthly(spark, base, [month], as_of, dry_below).filled()
    return out.select("skn", "obs_date", "rf_mm", "filled", "n_donors")


def gap_fill_accuracy(spark: SparkSession, base, months=DEFAULT_MONTHS, dry_below=None) -> DataFrame:
    """Per station and month: how far values filled from donors lie from the observed ones that they would replace."""
    job = Monthly(spark, base, months, dry_below=dry_below)
    return G.fill_accuracy(job.calendar(), job.t["gap_donors"], job.values, dry_below)


def fill_summary(spark: SparkSession, base, month: str = FILL_MONTH, as_of=None) -> DataFrame:
    """Per day: missing and present counts before and after filling, with shares and changes."""
    job = Monthly(spark, base, [month], as_of)
    return G.fill_summary(job.calendar(), job.filled())


def monthly_station_totals(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Monthly rain per station from filled days; a single missing day voids the month."""
    return Monthly(spark, base, months).totals()


def month_completeness(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Per month and region (and all regions): stations and days with no data."""
    job = Monthly(spark, base, months)
    return M.month_completeness(job.filled(), job.regions)


def monthly_region_files(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Monthly station totals with region and station metadata, one output per region."""
    return Monthly(spark, base, months).region_files()


def monthly_station_stats(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Summary statistics of monthly station totals per month and region, and statewide."""
    rows = M.with_statewide(Monthly(spark, base, months).region_files())
    return M.summary_stats(rows, ["month", "region"])


def station_reporting_rate(spark: SparkSession, base, months=DEFAULT_MONTHS) -> DataFrame:
    """Per station and month: days reported, filled, still missing and the longest gap."""
    job = Monthly(spark, base, months)
    return M.reporting_rate(job.raw_calendar(), job.filled(), job.totals())


def donor_table(spark: SparkSession, base, k: int = DONOR_CANDIDATES) -> DataFrame:
    """Donor statistics for each station and its k nearest same-region stations.

    Pairs come from the exact bucketed nearest-neighbour search, so the
    history self-join only ever covers those k partners per station.
    """
    net = Network(spark, base)
    pts = (
        net.stations.join(net.regions.where(F.col("region").isNotNull()).select("skn", "region"), "skn")
        .select("region", "skn", "lat", "lon")
    )
    nb = S.self_nearest(pts, ["region"], k)
    pairs = nb.select(F.col("skn").alias("target_skn"), F.col("other_skn").alias("donor_skn"))
    return G.donor_statistics(pairs, net.capped)
