"""Feed jobs: provider readings to provider daily totals, and feed audits.

Each function takes a Spark session and the folder holding the network's
Parquet tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import DAY_S, local_day
from pluvio.operators import readings as R
from pluvio.sources.tables import Tables


def _t(spark: SparkSession, base) -> Tables:
    """Tables of a data folder; a ``Tables`` or a mapping of table name to DataFrame passes as is."""
    return Tables(spark, base) if isinstance(base, str) else base


def feeds_for_days(t: Tables, days: list[dt.date]) -> Tables:
    """The tables with only those rows of the sub-daily feeds that the totals of ``days`` need."""
    return t.replaced(
        hads_feed=R.rows_for_days(t["hads_feed"], R.usable_hads, "sta_id", "obs_time", days),
        mesonet_feed=R.rows_for_days(t["mesonet_feed"], R.usable_mesonet, "station_id", "date_time", days),
        madis_feed=R.rows_for_days(t["madis_feed"], R.usable_madis, "station_id", "obs_time", days),
    )


# ---------------------------------------------------------------- daily totals per provider


def hads_daily_totals(spark: SparkSession, base) -> DataFrame:
    """Daily rain per HADS platform from cumulative inch readings, for well-covered local days.

    Unusable rows are dropped first; re-sent copies keep the earliest
    transmission; the counter is differenced; days need 23 readings and 95 %
    coverage of their modal interval.
    """
    days = R.gate(R.hads_days(_t(spark, base)["hads_feed"]), R.HADS_MIN_READINGS, R.MIN_COVERAGE)
    return days.select(
        F.col("source_id").alias("sta_id"), "nws_sid", "obs_date", "n_readings", "interval_s", "coverage", "rf_mm"
    )


def mesonet_daily_totals(spark: SparkSession, base) -> DataFrame:
    """Daily rain per mesonet station from five-minute amounts; 95 % coverage, no count gate."""
    days = R.gate(R.mesonet_days(_t(spark, base)["mesonet_feed"]), None, R.MIN_COVERAGE)
    return days.select(
        F.col("source_id").alias("station_id"), "obs_date", "n_readings", "interval_s", "coverage", "rf_mm"
    )


def rain_events(spark: SparkSession, base, dry_s: int = R.EVENT_DRY_S) -> DataFrame:
    """Rain events of every mesonet station, with duration, total and heaviest hour; six dry hours end an event."""
    return R.rain_events(R.mesonet_readings(_t(spark, base)["mesonet_feed"]), dry_s).withColumnRenamed("source_id", "station_id")


def madis_daily_totals(spark: SparkSession, base) -> DataFrame:
    """Daily rain per MADIS station from cumulative mm, precipAccum preferred per station-day."""
    days = R.gate(R.madis_days(_t(spark, base)["madis_feed"]), R.MADIS_MIN_READINGS, R.MIN_COVERAGE)
    return days.select(
        F.col("source_id").alias("station_id"), "obs_date", "used_var", "n_readings", "interval_s", "coverage", "rf_mm"
    )


def nws_daily_totals(spark: SparkSession, base) -> DataFrame:
    """Daily rain per NWS station from hourly amounts on the feed's own dates."""
    return R.nws_daily(_t(spark, base)["nws_hourly"])


def scan_daily_totals(spark: SparkSession, base, dates: list | None = None) -> DataFrame:
    """SCAN daily totals for the requested dates (default: every date present)."""
    return R.scan_daily_values(_t(spark, base)["scan_daily"], dates)


# ---------------------------------------------------------------- sub-daily views


def hads_hourly_totals(spark: SparkSession, base) -> DataFrame:
    """Hourly rain per HADS platform on local hours; all-missing hours are 0."""
    steps = R.counter_steps(R.hads_readings(_t(spark, base)["hads_feed"]))
    return R.hourly_totals(steps).select(F.col("source_id").alias("sta_id"), "hour_start", "n_readings", "rf_mm")


def counter_increments(spark: SparkSession, base) -> DataFrame:
    """Per-reading increments of HADS counters with first/gap/reset/ok status."""
    steps = R.counter_steps(R.hads_readings(_t(spark, base)["hads_feed"]))
    return steps.select(
        F.col("source_id").alias("sta_id"),
        "obs_time",
        "obs_date",
        F.col("value").alias("mm"),
        F.col("prev_value").alias("prev_mm"),
        F.col("increment").alias("increment_mm"),
        "status",
    )


def reading_modal_interval(spark: SparkSession, base) -> DataFrame:
    """Usual reporting interval per feed station and local day, across the sub-daily feeds."""
    t = _t(spark, base)
    series = [
        ("hads", R.hads_readings(t["hads_feed"])),
        ("synoptic", R.mesonet_readings(t["mesonet_feed"])),
        ("madis", R.madis_readings(t["madis_feed"])),
    ]
    out = None
    for provider, readings in series:
        days = R.station_days(readings.select("source_id", "obs_time", "value", "obs_date"), counter=False)
        mode = days.where(F.col("n_gaps") > 0)
        part = mode.select(
            F.lit(provider).alias("provider"),
            "source_id",
            "obs_date",
            "interval_s",
            "n_gaps",
            (F.col("n_modal") / F.col("n_gaps")).alias("share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def provider_days(t: Tables) -> DataFrame:
    """Ungated station-days of the three sub-daily feeds with their gate thresholds."""
    parts = [
        ("hads", R.hads_days(t["hads_feed"]), R.HADS_MIN_READINGS),
        ("synoptic", R.mesonet_days(t["mesonet_feed"]), None),
        ("madis", R.madis_days(t["madis_feed"]), R.MADIS_MIN_READINGS),
    ]
    out = None
    for provider, days, min_n in parts:
        part = days.select(
            F.lit(provider).alias("provider"),
            "source_id",
            "obs_date",
            "n_readings",
            "coverage",
            F.lit(min_n).cast("int").alias("min_n"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def provider_day_coverage(spark: SparkSession, base) -> DataFrame:
    """Per provider and day: station-days computed, passing, and failing each gate."""
    days = provider_days(_t(spark, base))
    count_ok = F.col("min_n").isNull() | (F.col("n_readings") >= F.col("min_n"))
    cov_ok = F.coalesce(F.col("coverage"), F.lit(0.0)) >= R.MIN_COVERAGE
    return days.groupBy("provider", "obs_date").agg(
        F.count("*").alias("n_station_days"),
        F.count_if(count_ok & cov_ok).alias("n_pass"),
        F.count_if(~count_ok).alias("n_fail_count"),
        F.count_if(count_ok & ~cov_ok).alias("n_fail_coverage"),
        F.avg("coverage").alias("mean_coverage"),
    )


# ---------------------------------------------------------------- audits


def late_rerun_days(spark: SparkSession, base, lateness_s: int = DAY_S) -> DataFrame:
    """Local days whose HADS or mesonet totals need a rerun because copies arrived late."""
    t = _t(spark, base)
    rows = R.usable_hads(t["hads_feed"]).select(F.lit("hads").alias("provider"), "source_id", "obs_time", "received_at")
    rows = rows.unionByName(
        R.usable_mesonet(t["mesonet_feed"]).select(
            F.lit("synoptic").alias("provider"), "source_id", "obs_time", "received_at"
        )
    )
    late = R.late_rows(rows, lateness_s).where("late")
    return late.groupBy("provider", "obs_date").agg(
        F.count("*").alias("n_late"),
        F.countDistinct("source_id").alias("n_stations"),
        F.max("delay_s").alias("max_delay_s"),
    )


def feed_rows(t: Tables) -> DataFrame:
    """All rows of both arrival-ordered feeds in one shape, every variable."""
    hads = t["hads_feed"].select(
        F.lit("hads").alias("provider"),
        F.col("sta_id").alias("source_id"),
        F.trim("var").alias("var"),
        "obs_time",
        F.col("value").cast("string").alias("value"),
        "received_at",
    )
    meso = t["mesonet_feed"].select(
        F.lit("synoptic").alias("provider"),
        F.col("station_id").alias("source_id"),
        F.trim("var").alias("var"),
        F.col("date_time").alias("obs_time"),
        F.trim("value").alias("value"),
        "received_at",
    )
    return hads.unionByName(meso)


def dedupe_feed_readings(spark: SparkSession, base) -> DataFrame:
    """One reading per provider, station, variable and time: the first transmission.

    ``copies`` counts rows sharing the key and ``differing`` tells whether
    their values disagree (NULL equal to NULL). One hash aggregate does it all.
    """
    rows = feed_rows(_t(spark, base))
    first = F.min(
        F.struct(
            "received_at",
            F.col("value").isNull().alias("value_null"),
            "value",
        )
    )
    agg = rows.groupBy("provider", "source_id", "var", "obs_time").agg(
        first.alias("k"),
        F.count("*").alias("copies"),
        F.countDistinct("value").alias("n_values"),
        F.max(F.col("value").isNull().cast("int")).alias("any_null"),
    )
    differing = (F.col("n_values") + F.col("any_null")) > 1
    return agg.select(
        "provider",
        "source_id",
        "var",
        "obs_time",
        F.col("k.value").alias("value"),
        F.col("k.received_at").alias("received_at"),
        "copies",
        differing.alias("differing"),
    )


def decimal_text(number: str) -> F.Column:
    """A number as plain decimal text, such as 12.0 or 0.0005."""
    n = F.col(number)
    usual = (n == 0) | F.abs(n).between(1e-3, 9_999_999)
    plain = F.regexp_replace(F.format_string("%.12f", n), r"(\.\d+?)0+$", "$1")
    return F.when(n.isNotNull(), F.when(usual, n.cast("string")).otherwise(plain))


def classified_feed_rows(t: Tables) -> DataFrame:
    """Every row of the five feeds in one shape, with ``pre``: the first reason to reject it
    before de-duplication (other_variable, flagged, null_value), NULL for a usable row.

    Copies of a usable reading (same provider, station, variable and time) are
    settled by ``classified_counts`` and ``quarantine_rows``: the earliest
    received copy is kept and the others are duplicates.
    """
    hads = t["hads_feed"]
    none = F.lit(None)
    h = hads.select(
        F.lit("hads").alias("provider"),
        F.col("sta_id").alias("source_id"),
        F.trim("var").alias("variable"),
        F.col("var").alias("stored_variable"),
        "obs_time",
        local_day("obs_time").alias("obs_date"),
        none.cast("int").alias("hour_ending"),
        "received_at",
        F.col("value").alias("num"),
        decimal_text("value").alias("value"),
        F.when(F.trim("var") != R.HADS_PRECIP_VAR, "other_variable")
        .when(~(F.col("random").isNull() | (F.trim("random") == "")), "flagged")
        .when(F.col("value").isNull(), "null_value")
        .alias("pre"),
    )
    meso_num = R.mesonet_amount("value")
    m = t["mesonet_feed"].select(
        F.lit("synoptic").alias("provider"),
        F.col("station_id").alias("source_id"),
        F.trim("var").alias("variable"),
        F.col("var").alias("stored_variable"),
        F.col("date_time").alias("obs_time"),
        local_day("date_time").alias("obs_date"),
        none.cast("int").alias("hour_ending"),
        "received_at",
        meso_num.alias("num"),
        F.col("value"),
        F.when(F.trim("var") != R.MESONET_PRECIP_VAR, "other_variable").when(meso_num.isNull(), "null_value").alias("pre"),
    )
    d = t["madis_feed"].select(
        F.lit("madis").alias("provider"),
        F.col("station_id").alias("source_id"),
        F.col("varname").alias("variable"),
        F.col("varname").alias("stored_variable"),
        "obs_time",
        local_day("obs_time").alias("obs_date"),
        none.cast("int").alias("hour_ending"),
        none.cast("timestamp").alias("received_at"),
        F.col("value").alias("num"),
        decimal_text("value").alias("value"),
        F.when(~F.col("varname").isin(*R.MADIS_PRECIP_VARS), "other_variable")
        .when(F.col("value").isNull(), "null_value")
        .alias("pre"),
    )
    n = t["nws_hourly"].select(
        F.lit("nws").alias("provider"),
        F.col("nwsli").alias("source_id"),
        none.cast("string").alias("variable"),
        none.cast("string").alias("stored_variable"),
        none.cast("timestamp").alias("obs_time"),
        "obs_date",
        "hour_ending",
        none.cast("timestamp").alias("received_at"),
        F.col("prec_mm_1hr").alias("num"),
        decimal_text("prec_mm_1hr").alias("value"),
        F.when(F.col("prec_mm_1hr").isNull(), "null_value").alias("pre"),
    )
    s = t["scan_daily"].select(
        F.lit("scan").alias("provider"),
        F.col("scan_id").alias("source_id"),
        none.cast("string").alias("variable"),
        none.cast("string").alias("stored_variable"),
        none.cast("timestamp").alias("obs_time"),
        "obs_date",
        none.cast("int").alias("hour_ending"),
        none.cast("timestamp").alias("received_at"),
        F.col("rf_mm").alias("num"),
        decimal_text("rf_mm").alias("value"),
        F.when(F.col("rf_mm").isNull(), "null_value").alias("pre"),
    )
    return h.unionByName(m).unionByName(d).unionByName(n).unionByName(s)


READING_KEY = ["provider", "source_id", "variable", "obs_time", "obs_date", "hour_ending"]


def classified_counts(t: Tables) -> DataFrame:
    """Rows per provider, local day and reason, from one grouped count per reading.

    Rows rejected before de-duplication count under their reason; of the
    usable copies of one reading, one is 'ok' and the rest are 'duplicate'.
    The count combines map-side, so copies never meet in one task however
    often a reading is re-sent.
    """
    per_key = classified_feed_rows(t).groupBy(*READING_KEY, "pre").agg(F.count("*").alias("n"))
    parts = F.when(
        F.col("pre").isNotNull(), F.array(F.struct(F.col("pre").alias("reason"), F.col("n").alias("n")))
    ).otherwise(
        F.array(
            F.struct(F.lit("ok").alias("reason"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("duplicate").alias("reason"), (F.col("n") - 1).alias("n")),
        )
    )
    out = per_key.select("provider", "obs_date", F.explode(parts).alias("p")).where(F.col("p.n") > 0)
    return out.select("provider", "obs_date", "p.reason", "p.n")


def feed_validation_report(spark: SparkSession, base) -> DataFrame:
    """Rows the daily jobs cannot use, counted by provider, local day and reason (plus 'ok')."""
    counts = classified_counts(_t(spark, base))
    return counts.groupBy("provider", "obs_date", "reason").agg(F.sum("n").cast("long").alias("n_rows"))


def quarantine_rows(spark: SparkSession, base) -> DataFrame:
    """The rejected rows as received, with their reason, for the quarantine table.

    Duplicates are found without gathering a reading's copies in one task:
    copies are first counted per distinct content (combined map-side), the
    kept copy of each reading is a grouped minimum, and each content then
    contributes its count, less one for the kept copy, as duplicate rows.
    """
    rows = classified_feed_rows(_t(spark, base))
    cols = ["provider", "source_id", F.col("stored_variable").alias("variable"), "obs_time", "obs_date", "hour_ending", "value"]
    rejected = rows.where(F.col("pre").isNotNull()).select(*cols, F.col("pre").alias("reason"))
    usable = rows.where(F.col("pre").isNull())
    content = usable.groupBy(*READING_KEY, "stored_variable", "received_at", "num", "value").agg(F.count("*").alias("_c"))
    kept = usable.groupBy(*READING_KEY).agg(F.min(F.struct("received_at", "num", "value", "stored_variable")).alias("_k"))
    kept = kept.select(*[F.col(c).alias(f"_{c}") for c in READING_KEY], "_k")
    # Daily-total feeds have no observation time: the key may hold NULLs, so the join is null-safe.
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in READING_KEY]
    is_kept = (
        F.col("received_at").eqNullSafe(F.col("_k.received_at"))
        & F.col("num").eqNullSafe(F.col("_k.num"))
        & F.col("value").eqNullSafe(F.col("_k.value"))
        & F.col("stored_variable").eqNullSafe(F.col("_k.stored_variable"))
    )
    extra = content.join(kept, same_key).withColumn("_d", F.col("_c") - F.when(is_kept, 1).otherwise(0))
    repeat = F.array_repeat(F.lit("duplicate"), F.col("_d").cast("int"))
    dup = extra.where(F.col("_d") > 0).select(*cols, F.explode(repeat).alias("reason"))
    return rejected.unionByName(dup)
