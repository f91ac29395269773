"""Gap filling by the normal-ratio method, and the donor statistics it relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import correlation, round_half_even_pct

MAX_DONORS = 3
# Donor gates: rank correlation, shared days and normal-ratio bounds.
MIN_SPEARMAN = 0.6
MIN_SHARED_DAYS = 1100
RATIO_BOUNDS = (0.3, 2.7)


def donor_fills(gaps: DataFrame, donors: DataFrame, observed: DataFrame, n: int = MAX_DONORS, dry_below: float | None = None) -> DataFrame:
    """What the donors give for each station-day in ``gaps`` (``skn, obs_date``): ``_fill``, and ``_n`` donors used.

    The other arguments are as in ``fill_gaps``. Station-days without a usable
    donor have no row. A station is never its own donor.
    """
    donors = donors.where("target_skn != donor_skn").select("target_skn", "donor_skn", "spearman", "ratio").distinct()
    offers = (
        gaps.join(donors, gaps.skn == donors.target_skn)
        .join(
            observed.where(F.col("rf_mm").isNotNull()).select(
                F.col("skn").alias("donor_skn"), "obs_date", F.col("rf_mm").alias("donor_mm")
            ),
            ["donor_skn", "obs_date"],
        )
    )
    w = Window.partitionBy("skn", "obs_date").orderBy(F.col("spearman").desc_nulls_last(), "donor_skn")
    used = offers.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    fills = used.groupBy("skn", "obs_date").agg(
        F.avg(F.col("ratio") * F.col("donor_mm")).alias("_fill"),
        F.count("*").cast("int").alias("_n"),
        F.min_by("donor_mm", "_r").alias("_first"),
    )
    if dry_below is not None:
        fills = fills.withColumn("_fill", F.when(F.col("_first") < dry_below, F.lit(0.0)).otherwise(F.col("_fill")))
    return fills.drop("_first")


def fill_gaps(
    calendar: DataFrame,
    donors: DataFrame,
    observed: DataFrame,
    n: int = MAX_DONORS,
    dry_below: float | None = None,
) -> DataFrame:
    """Fill NULL station-days from up to ``n`` donors that reported that day.

    ``calendar``: ``month, as_of, skn, obs_date, rf_mm`` (one row per station-day to fill or keep).
    ``donors``: ``target_skn, donor_skn, spearman, ratio``, ranked by falling
    Spearman (NULL last), then donor key. ``observed``: ``skn, obs_date, rf_mm``,
    the observed values donors may give; filled values never donate.
    The fill is the mean of ``ratio × donor value``; with ``dry_below`` set, a
    first used donor below it makes the fill 0. Observed values are never changed.

    Returns ``month, as_of, skn, obs_date, rf_mm, filled, n_donors`` after dropping
    stations that have no value at all in the month.
    """
    gaps = calendar.where(F.col("rf_mm").isNull()).select("skn", "obs_date")
    fills = donor_fills(gaps, donors, observed, n, dry_below)
    out = calendar.select("month", "as_of", "skn", "obs_date", "rf_mm").join(fills, ["skn", "obs_date"], "left")
    gap = F.col("rf_mm").isNull()
    out = out.select(
        "month",
        "as_of",
        "skn",
        "obs_date",
        F.when(gap, F.col("_fill")).otherwise(F.col("rf_mm")).alias("rf_mm"),
        (gap & F.col("_fill").isNotNull()).alias("filled"),
        F.when(gap, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_donors"),
    )
    has_any = F.count("rf_mm").over(Window.partitionBy("month", "skn"))
    return out.withColumn("_any", has_any).where(F.col("_any") > 0).drop("_any")


def fill_accuracy(calendar: DataFrame, donors: DataFrame, observed: DataFrame, dry_below: float | None = None) -> DataFrame:
    """How close fills come to the truth, per station and month: each observed value against what its donors would give.

    Arguments are as in ``fill_gaps``. ``n_observed`` counts the observed
    values and ``n_tested`` those with a usable donor; mean absolute error,
    root mean squared error, bias (observed − predicted) and squared
    correlation are over the tested ones, and NULL without any. The
    correlation is NULL as well when either side is constant.
    """
    kept = calendar.where(F.col("rf_mm").isNotNull()).select("skn", "month", "obs_date", "rf_mm")
    tested = kept.join(donor_fills(kept.select("skn", "obs_date"), donors, observed, dry_below=dry_below), ["skn", "obs_date"], "left")
    error = F.col("rf_mm") - F.col("_fill")
    r = correlation(F.when(F.col("_fill").isNotNull(), F.col("rf_mm")), F.col("_fill"))
    return tested.groupBy("skn", "month").agg(
        F.count("*").alias("n_observed"),
        F.count("_fill").alias("n_tested"),
        F.avg(F.abs(error)).alias("mae_mm"),
        F.sqrt(F.avg(error * error)).alias("rmse_mm"),
        F.avg(error).alias("bias_mm"),
        (r * r).alias("rsq"),
    )


def fill_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day: missing and present counts before and after filling, shares and changes in percent."""
    b = before.groupBy("obs_date").agg(
        F.count_if(F.col("rf_mm").isNull()).alias("na_unfilled"), F.count("rf_mm").alias("rf_unfilled")
    )
    a = after.groupBy("obs_date").agg(
        F.count_if(F.col("rf_mm").isNull()).alias("na_filled"), F.count("rf_mm").alias("rf_filled")
    )
    j = b.join(a, "obs_date", "full").fillna(0, ["na_unfilled", "rf_unfilled", "na_filled", "rf_filled"])
    return j.select(
        "obs_date",
        "na_unfilled",
        "rf_unfilled",
        "na_filled",
        "rf_filled",
        round_half_even_pct(F.col("na_unfilled"), F.col("na_unfilled") + F.col("rf_unfilled")).alias("unfilled_na_per"),
        round_half_even_pct(F.col("na_filled"), F.col("na_filled") + F.col("rf_filled")).alias("filled_na_per"),
        round_half_even_pct(F.col("rf_filled") - F.col("rf_unfilled"), F.col("rf_unfilled")).alias("per_rf_change"),
        round_half_even_pct(F.col("na_filled") - F.col("na_unfilled"), F.col("na_unfilled")).alias("per_na_change"),
    )


def average_ranks(df: DataFrame, part: list[str], value: str, out: str) -> DataFrame:
    """Rank of ``value`` within ``part``, ties sharing the mean of their positions."""
    w = Window.partitionBy(*part).orderBy(value)
    ties = Window.partitionBy(*part, value)
    return df.withColumn(out, F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0)


def donor_statistics(
    pairs: DataFrame,
    values: DataFrame,
    min_shared: int = 3,
    min_spearman: float = MIN_SPEARMAN,
    min_days: int = MIN_SHARED_DAYS,
    ratio_bounds: tuple[float, float] = RATIO_BOUNDS,
) -> DataFrame:
    """Rank correlation, overlap and normal ratio per ordered station pair on shared days.

    ``pairs``: ``target_skn, donor_skn``; ``values``: ``skn, obs_date, rf_mm``
    (present values only). Ranks are taken over each pair's shared days, so
    every window is one pair's history.
    """
    v = values.where(F.col("rf_mm").isNotNull()).select("skn", "obs_date", "rf_mm")
    t = v.select(F.col("skn").alias("target_skn"), "obs_date", F.col("rf_mm").alias("vt"))
    d = v.select(F.col("skn").alias("donor_skn"), "obs_date", F.col("rf_mm").alias("vd"))
    shared = pairs.join(t, "target_skn").join(d, ["donor_skn", "obs_date"])
    key = ["target_skn", "donor_skn"]
    shared = average_ranks(average_ranks(shared, key, "vt", "rt"), key, "vd", "rd")
    stats = shared.groupBy(*key).agg(
        F.count("*").alias("n_shared"),
        correlation("rt", "rd").alias("_corr"),
        F.stddev_pop("vt").alias("_st"),
        F.stddev_pop("vd").alias("_sd"),
        F.avg("vt").alias("_mt"),
        F.avg("vd").alias("_md"),
    )
    stats = stats.where(F.col("n_shared") >= min_shared)
    spearman = F.when((F.col("_st") > 0) & (F.col("_sd") > 0), F.col("_corr"))
    ratio = F.when(F.col("_md") != 0, F.col("_mt") / F.col("_md"))
    out = stats.select(*key, "n_shared", spearman.alias("spearman"), ratio.alias("ratio"))
    lo, hi = ratio_bounds
    passes = (F.col("spearman") > min_spearman) & (F.col("n_shared") >= min_days) & (F.col("ratio") > lo) & (
        F.col("ratio") < hi
    )
    return out.withColumn("passes", F.coalesce(passes, F.lit(False)))
