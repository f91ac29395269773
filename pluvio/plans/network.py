"""Network jobs: the priority merge of all providers and the station state around it."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import DAY_S, data_version
from pluvio.operators import network as N
from pluvio.operators import readings as R
from pluvio.plans import feeds
from pluvio.session import cut_lineage
from pluvio.sources.tables import Tables

#: Amounts that differ by no more than this are the same.
REVISION_MM = 0.001


class Network:
    """Lazily built DataFrames of one data folder, shared by the network queries."""

    def __init__(self, spark: SparkSession, base, provider_daily: dict[str, DataFrame] | None = None):
        self.t = base if isinstance(base, Tables) else Tables(spark, base)
        self.spark = spark
        self._provider_daily = provider_daily

    @cached_property
    def provider_daily(self) -> dict[str, DataFrame]:
        """Daily totals per provider with ``source_id``: given ones (e.g. tables written earlier), else computed."""
        if self._provider_daily is not None:
            return self._provider_daily
        t = self.t
        return {
            "hads": feeds.hads_daily_totals(self.spark, t).withColumnRenamed("sta_id", "source_id"),
            "synoptic": feeds.mesonet_daily_totals(self.spark, t).withColumnRenamed("station_id", "source_id"),
            "nws": feeds.nws_daily_totals(self.spark, t).withColumnRenamed("nwsli", "source_id"),
            "madis": feeds.madis_daily_totals(self.spark, t).withColumnRenamed("station_id", "source_id"),
            "scan": feeds.scan_daily_totals(self.spark, t).withColumnRenamed("scan_id", "source_id"),
        }

    @cached_property
    def stations(self) -> DataFrame:
        return self.t["gauge_stations"]

    @cached_property
    def crosswalk(self) -> DataFrame:
        return N.crosswalk(self.stations)

    @cached_property
    def candidates(self) -> DataFrame:
        return N.candidates(self.provider_daily)

    @cached_property
    def mapped(self) -> DataFrame:
        """Provider station-days with their station key, stored once: the merge, its audits and
        the before-merge counts all read it, and none of them recomputes the feeds."""
        return cut_lineage(N.mapped(self.candidates, self.crosswalk))

    @cached_property
    def merge_groups(self) -> DataFrame:
        return N.merge_by_priority(self.mapped)

    @cached_property
    def merged(self) -> DataFrame:
        """The raw daily table, stored once per job: every later step reads it several times."""
        return cut_lineage(
            self.merge_groups.select("skn", "obs_date", F.col("best.rf_mm").alias("rf_mm"), "best.provider", "best.source_id")
        )

    @cached_property
    def capped(self) -> DataFrame:
        return N.range_check(self.merged)

    @cached_property
    def regions(self) -> DataFrame:
        return N.station_regions(self.stations)

    @cached_property
    def state(self) -> DataFrame:
        return N.last_seen(self.merged, self.t["prior_last_seen"], self.stations)

    def reporting(self) -> DataFrame:
        """Capped values present, with the station's region (stations without one left out)."""
        return (
            self.capped.where(F.col("rf_mm").isNotNull())
            .join(self.regions.where(F.col("region").isNotNull()).select("skn", "region"), "skn")
            .select("skn", "obs_date", "region", "rf_mm")
        )


def station_crosswalk(spark: SparkSession, base) -> DataFrame:
    """Long map from each provider's station id to the station key."""
    return Network(spark, base).crosswalk


def daily_station_merge(spark: SparkSession, base) -> DataFrame:
    """One raw daily value per station and local day from the best-priority provider."""
    return Network(spark, base).merged


def on_time_tables(t: Tables, lateness_s: int = DAY_S) -> Tables:
    """The tables as they stood before late rows arrived."""
    return t.replaced(
        hads_feed=R.on_time(t["hads_feed"], "obs_time", lateness_s), mesonet_feed=R.on_time(t["mesonet_feed"], "date_time", lateness_s)
    )


def revisions(first: DataFrame, final: DataFrame) -> DataFrame:
    """Station-days that differ between two merged daily tables: added, removed or changed."""
    sides = [
        merged.select("skn", "obs_date", F.struct("rf_mm", "provider", "source_id").alias(side)) for side, merged in (("first", first), ("final", final))
    ]
    differs = (
        (F.abs(F.col("first.rf_mm") - F.col("final.rf_mm")) > REVISION_MM)
        | (F.col("first.provider") != F.col("final.provider"))
        | (F.col("first.source_id") != F.col("final.source_id"))
    )
    change = F.when(F.col("first").isNull(), "added").when(F.col("final").isNull(), "removed").when(differs, "changed")
    both = sides[0].join(sides[1], ["skn", "obs_date"], "full").withColumn("change", change).where("change is not null")
    return both.select(
        "skn", "obs_date", "change", F.col("first.rf_mm").alias("first_mm"), F.col("final.rf_mm").alias("final_mm"),
        F.col("first.provider").alias("first_provider"), F.col("final.provider").alias("final_provider"),
    )


def late_data_revisions(spark: SparkSession, base, lateness_s: int = DAY_S) -> DataFrame:
    """Station-days whose merged value changes once late readings are in: the first value against the final one."""
    t = base if isinstance(base, Tables) else Tables(spark, base)
    return revisions(Network(spark, on_time_tables(t, lateness_s)).merged, Network(spark, t).merged)


def unknown_station_register(spark: SparkSession, base, previous: DataFrame | None = None) -> DataFrame:
    """Provider ids reporting daily totals but missing from the station table."""
    net = Network(spark, base)
    return N.unknown_ids(net.candidates, net.crosswalk, previous)


def source_counts(spark: SparkSession, base) -> DataFrame:
    """Stations per provider and day before and after the merge, with SUBTOTAL and TOTAL rows."""
    net = Network(spark, base)
    return N.source_counts(net.mapped, net.merged)


def provider_agreement(spark: SparkSession, base) -> DataFrame:
    """Station-days reported by two or more providers, their spread and the merge's choice."""
    g = Network(spark, base).merge_groups.where(F.col("n_providers") >= 2)
    return g.select(
        "skn",
        "obs_date",
        F.col("n_providers").cast("int"),
        "min_mm",
        "max_mm",
        (F.col("max_mm") - F.col("min_mm")).alias("spread_mm"),
        F.col("best.provider").alias("chosen_provider"),
        F.col("best.rf_mm").alias("chosen_mm"),
    )


def last_observation_update(spark: SparkSession, base) -> DataFrame:
    """Latest raw-report date per station merged with the previous state, with metadata."""
    return Network(spark, base).state


def station_regions(spark: SparkSession, base) -> DataFrame:
    """Mapping region of every station from its island code."""
    return Network(spark, base).regions


def active_stations(spark: SparkSession, base, as_of: str = "2024-02-29") -> DataFrame:
    """Stations whose last raw report is at most 730 days before ``as_of``."""
    return N.activity(Network(spark, base).state, as_of)


def station_calendar(spark: SparkSession, base, month: str = "2024-02", as_of: str | None = None) -> DataFrame:
    """Every active station on every day of the month up to ``as_of``, with its raw value or a gap."""
    net = Network(spark, base)
    cal = N.station_calendar(net.merged, net.state, N.month_bounds([month], as_of))
    return cal.select("skn", "obs_date", "rf_mm", "observed")


def data_version_by_day(spark: SparkSession, base, as_of: str = "2024-03-01") -> DataFrame:
    """Release status of each merged day by its age at ``as_of``."""
    days = Network(spark, base).merged.select("obs_date").distinct()
    age = F.datediff(F.lit(dt.date.fromisoformat(as_of)), F.col("obs_date")).cast("int")
    return days.select("obs_date", age.alias("age_days"), data_version(age).alias("data_version"))


def range_capped_values(spark: SparkSession, base, max_mm: float = N.MAX_DAILY_MM) -> DataFrame:
    """Merged daily values with amounts above ``max_mm`` set to missing."""
    return N.range_check(Network(spark, base).merged, max_mm)


def wettest_station_days(spark: SparkSession, base, k: int = 5) -> DataFrame:
    """The k wettest station-days per region and month."""
    return N.top_days(Network(spark, base).reporting(), k)


def regional_daily_summary(spark: SparkSession, base) -> DataFrame:
    """Reporting stations, mean, median, maximum and wet share per region and day."""
    rep = Network(spark, base).reporting()
    return rep.groupBy("region", "obs_date").agg(
        F.count("*").alias("n_stations"),
        F.avg("rf_mm").alias("mean_mm"),
        F.median("rf_mm").alias("median_mm"),
        F.max("rf_mm").alias("max_mm"),
        F.avg(F.when(F.col("rf_mm") > 0, 1.0).otherwise(0.0)).alias("wet_share"),
    )
