"""Monthly totals, completeness checks and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL_REGIONS = "All"


def monthly_totals(filled: DataFrame) -> DataFrame:
    """Monthly sum per station; any NULL or absent day from the 1st to the run date voids it.

    ``filled``: ``month, as_of, skn, obs_date, rf_mm`` with one row per calendar day.
    """
    n_days = (F.datediff("as_of", "month") + 1).cast("int")
    g = filled.groupBy("skn", "month", "as_of").agg(
        F.count("rf_mm").alias("_n"), F.sum("rf_mm").alias("rf_mm")
    )
    return g.where(F.col("_n") == n_days).select("skn", "month", "rf_mm", n_days.alias("n_days"))


def month_completeness(filled: DataFrame, regions: DataFrame) -> DataFrame:
    """Per month and region, and for all regions: stations, and the days no station reported.

    ``filled``: ``month, as_of, skn, obs_date, rf_mm``; ``regions``: ``skn, region``.
    """
    rows = filled.join(regions.select("skn", "region"), "skn", "left")
    per_region = rows.where(F.col("region").isNotNull())
    everything = rows.withColumn("region", F.lit(ALL_REGIONS))
    both = per_region.unionByName(everything)
    days = both.groupBy("month", "region", "obs_date").agg(F.count("rf_mm").alias("_v"))
    missing = F.when(F.col("_v") == 0, F.date_format("obs_date", "yyyy-MM-dd"))
    check = days.groupBy("month", "region").agg(
        F.count_if(F.col("_v") == 0).cast("int").alias("n_missing"),
        F.array_join(F.array_sort(F.collect_list(missing)), ",").alias("missing_days"),
    )
    stations = both.groupBy("month", "region").agg(F.countDistinct("skn").alias("n_stations"))
    return stations.join(check, ["month", "region"]).select("month", "region", "n_stations", "n_missing", "missing_days")


def summary_stats(values: DataFrame, by: list[str], value: str = "rf_mm") -> DataFrame:
    """Count, min, mean, median, max, sample SD and SD/√n of a value per group."""
    sd = F.stddev_samp(value)
    return values.groupBy(*by).agg(
        F.count(value).alias("n_stations"),
        F.min(value).alias("min_mm"),
        F.avg(value).alias("mean_mm"),
        F.median(value).alias("median_mm"),
        F.max(value).alias("max_mm"),
        sd.alias("sd_mm"),
        (sd / F.sqrt(F.count(value))).alias("se_mm"),
    )


def with_statewide(df: DataFrame, region: str = "region") -> DataFrame:
    """The rows once per region and once more under the statewide label."""
    return df.unionByName(df.withColumn(region, F.lit(ALL_REGIONS)))


def reporting_rate(calendar: DataFrame, filled: DataFrame, totals: DataFrame) -> DataFrame:
    """Per station and month: days, observed, filled, still missing, longest unobserved run."""
    w = Window.partitionBy("month", "skn", "observed").orderBy("obs_date")
    runs = calendar.withColumn("_grp", F.datediff("obs_date", "month") - F.row_number().over(w))
    gaps = (
        runs.where(~F.col("observed"))
        .groupBy("month", "skn", "_grp")
        .agg(F.count("*").alias("_len"))
        .groupBy("month", "skn")
        .agg(F.max("_len").cast("int").alias("longest_gap"))
    )
    base = calendar.groupBy("month", "skn").agg(
        F.count("*").cast("int").alias("n_days"), F.count_if("observed").cast("int").alias("n_observed")
    )
    nf = filled.groupBy("month", "skn").agg(F.count_if("filled").cast("int").alias("n_filled"))
    has = totals.select("skn", "month", F.lit(True).alias("has_total"))
    out = base.join(nf, ["month", "skn"], "left").join(gaps, ["month", "skn"], "left").join(has, ["skn", "month"], "left")
    out = out.fillna(0, ["n_filled", "longest_gap"]).fillna(False, ["has_total"])
    return out.select(
        "skn",
        "month",
        "n_days",
        "n_observed",
        "n_filled",
        (F.col("n_days") - F.col("n_observed") - F.col("n_filled")).cast("int").alias("n_missing"),
        "longest_gap",
        "has_total",
    )
