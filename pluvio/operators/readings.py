"""From raw provider feeds to per-station daily totals.

The sub-daily feeds (HADS, mesonet, MADIS) share one shape once cleaned:
``(source_id, obs_time, value, obs_date, ...)`` with one row per station and
timestamp. Counter gauges are differenced, amount gauges summed, and each
station-day carries its modal reporting interval and coverage.

Partitioning: every window and aggregate here is keyed by station *and* local
day, so the largest task holds one station-day with its re-sent copies, however
much history a single station has. The only per-station step
runs on one row per station-day (the carry of the last reading into the next
day), which keeps a hot station from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import DAY_S, LOCAL_OFFSET_S, day_close_seconds, local_day, local_hour_start
from pluvio.session import cut_lineage, spread

MM_PER_INCH = 25.4
# Dry time that ends a rain event.
EVENT_DRY_S = 6 * 3600
# Variable names of the precipitation series in each feed.
HADS_PRECIP_VAR = "PC"
MESONET_PRECIP_VAR = "precip_accum_five_minute_set_1"
MADIS_PRECIP_VARS = ("precipAccum", "rawPrecip")


# ---------------------------------------------------------------- cleaning


def usable_hads(feed: DataFrame) -> DataFrame:
    """HADS precipitation rows with a value and no quality mark, in mm; all copies."""
    blank_flag = F.col("random").isNull() | (F.trim("random") == "")
    return feed.where((F.trim("var") == HADS_PRECIP_VAR) & blank_flag & F.col("value").isNotNull()).select(
        F.col("sta_id").alias("source_id"),
        "nws_sid",
        "obs_time",
        "received_at",
        (F.col("value") * MM_PER_INCH).alias("value"),
    )


def mesonet_amount(value) -> F.Column:
    """Five-minute amount parsed from plain or exponent decimals; NULL for blanks, 'NA', 'NaN' and other text."""
    text = F.trim(value)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def usable_mesonet(feed: DataFrame) -> DataFrame:
    """Mesonet five-minute precipitation rows whose value parses as a number; all copies."""
    return (
        feed.where(F.trim("var") == MESONET_PRECIP_VAR)
        .select(
            F.col("station_id").alias("source_id"),
            F.col("date_time").alias("obs_time"),
            "received_at",
            mesonet_amount("value").alias("value"),
        )
        .where(F.col("value").isNotNull())
    )


def usable_madis(feed: DataFrame) -> DataFrame:
    """MADIS precipitation rows (either variable) with a value, in mm as sent."""
    return feed.where(F.col("varname").isin(*MADIS_PRECIP_VARS) & F.col("value").isNotNull()).select(
        F.col("station_id").alias("source_id"), "varname", "obs_time", "value"
    )


# ---------------------------------------------------------------- de-duplication


def first_transmission(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per station and timestamp: the earliest received copy, then the smallest value.

    Rows are dealt out by station and local day and sorted once; the steps that
    follow a station's day in time order find them in place.
    """
    copies = Window.partitionBy("source_id", "obs_date", "obs_time").orderBy("received_at", "value", *extra)
    days = spread(rows.withColumn("obs_date", local_day("obs_time")), "source_id", "obs_date")
    first = days.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    return first.select("source_id", "obs_time", "received_at", "value", *extra, "obs_date")


def hads_readings(feed: DataFrame) -> DataFrame:
    """Kept HADS readings: one per platform and timestamp, value in mm."""
    return first_transmission(usable_hads(feed), extra=("nws_sid",))


def mesonet_readings(feed: DataFrame) -> DataFrame:
    """Kept mesonet readings: one per station and interval end, amount in mm."""
    return first_transmission(usable_mesonet(feed))


def rain_events(readings: DataFrame, dry_s: int = EVENT_DRY_S, interval_s: int = 300) -> DataFrame:
    """Runs of wet readings of a station that are less than ``dry_s`` seconds apart.

    ``readings``: ``source_id, obs_time, value``, one row per station and
    interval end; only amounts above 0 count. An event starts one interval
    before its first reading. ``peak_hour_mm`` is the largest sum over the hour
    up to any of its readings.
    """
    wet = readings.where(F.col("value") > 0).select("source_id", "value", F.unix_micros("obs_time").alias("_us"))
    station = Window.partitionBy("source_id").orderBy("_us")
    starts = F.coalesce(F.col("_us") - F.lag("_us").over(station) >= dry_s * 1_000_000, F.lit(True))
    events = wet.withColumn("_starts", starts).withColumn("_event", F.count_if("_starts").over(station))
    hour = Window.partitionBy("source_id", "_event").orderBy("_us").rangeBetween(1 - 3_600_000_000, 0)
    return events.withColumn("_hour", F.sum("value").over(hour)).groupBy("source_id", "_event").agg(
        F.timestamp_micros(F.min("_us") - interval_s * 1_000_000).alias("start_time"),
        F.timestamp_micros(F.max("_us")).alias("end_time"),
        F.count("*").alias("n_wet"),
        F.sum("value").alias("rf_mm"),
        F.max("_hour").alias("peak_hour_mm"),
    ).drop("_event")


def madis_readings(feed: DataFrame) -> DataFrame:
    """Kept MADIS readings after the per-day variable choice.

    For each station and local day, ``rawPrecip`` is used only when the station
    sent no ``precipAccum`` that day. One row per timestamp, the smallest value.
    """
    accum = F.col("varname") == "precipAccum"
    # Re-sent copies collapse before the window, so it sees one row per timestamp.
    rows = usable_madis(feed).groupBy("source_id", "obs_time").agg(
        F.min(F.when(accum, F.col("value"))).alias("_accum"), F.min(F.when(~accum, F.col("value"))).alias("_raw")
    )
    rows = rows.withColumn("obs_date", local_day("obs_time"))
    # In time order, as the steps that follow need it, so that the readings are sorted once.
    day = Window.partitionBy("source_id", "obs_date").orderBy("obs_time")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    has_accum = F.max(F.col("_accum").isNotNull()).over(whole_day)
    chosen = rows.withColumn("_has_accum", has_accum).select(
        "source_id",
        "obs_date",
        "obs_time",
        F.when(F.col("_has_accum"), F.col("_accum")).otherwise(F.col("_raw")).alias("value"),
        F.when(F.col("_has_accum"), "precipAccum").otherwise("rawPrecip").alias("used_var"),
    )
    return chosen.where(F.col("value").isNotNull())


# ---------------------------------------------------------------- series steps


def with_previous(readings: DataFrame) -> DataFrame:
    """Each kept reading with the station's previous one: ``prev_time``, ``prev_value`` and ``gap_s``.

    Returns ``source_id, obs_time, value, obs_date`` plus those three columns.
    Within a day the previous row comes from a window keyed by station and day.
    The first row of a day takes the last reading of the station's latest
    earlier day with data, found by a window over one row per station-day.
    Both paths read one shuffle of the readings by station and day, which
    Spark computes once and reuses, so the feed is scanned once.
    """
    # Readings without a station form no series; dropping them here keeps both paths' plans identical.
    base = readings.select("source_id", "obs_time", "value", "obs_date").where(F.col("source_id").isNotNull())
    base = base.repartition("source_id", "obs_date")
    w = Window.partitionBy("source_id", "obs_date").orderBy("obs_time")
    steps = base.withColumn("_lag_t", F.lag("obs_time").over(w)).withColumn("_lag_v", F.lag("value").over(w))
    day_last = base.groupBy("source_id", "obs_date").agg(
        F.max_by(F.struct(F.col("obs_time").alias("t"), F.col("value").alias("v")), "obs_time").alias("_last")
    )
    carry = day_last.select(
        "source_id",
        "obs_date",
        F.lag("_last").over(Window.partitionBy("source_id").orderBy("obs_date")).alias("_carry"),
    )
    steps = steps.join(carry, ["source_id", "obs_date"], "left")
    first = F.col("_lag_t").isNull()
    steps = steps.select(
        "source_id",
        "obs_time",
        "value",
        "obs_date",
        F.when(first, F.col("_carry.t")).otherwise(F.col("_lag_t")).alias("prev_time"),
        F.when(first, F.col("_carry.v")).otherwise(F.col("_lag_v")).alias("prev_value"),
    )
    return steps.withColumn("gap_s", F.unix_seconds("obs_time") - F.unix_seconds("prev_time"))


def counter_steps(readings: DataFrame, max_gap_s: int = DAY_S) -> DataFrame:
    """Increments of a cumulative gauge with a status per reading.

    ``increment`` is the rise since the previous reading; it is NULL for the
    first reading ('first'), after a gap over ``max_gap_s`` ('gap') and for a
    backward step ('reset'). The step after a reset starts from the lower value.
    """
    s = with_previous(readings)
    diff = F.col("value") - F.col("prev_value")
    status = (
        F.when(F.col("prev_time").isNull(), "first")
        .when(F.col("gap_s") > max_gap_s, "gap")
        .when(diff < 0, "reset")
        .otherwise("ok")
    )
    return s.withColumn("status", status).withColumn("increment", F.when(F.col("status") == "ok", diff))


def modal_interval(steps: DataFrame) -> DataFrame:
    """Most frequent gap per station-day; a tie goes to the gap first met that day.

    Returns ``source_id, obs_date, interval_s, n_gaps, n_modal``.
    """
    per_gap = (
        steps.where(F.col("gap_s").isNotNull())
        .groupBy("source_id", "obs_date", "gap_s")
        .agg(F.count("*").alias("n"), F.min("obs_time").alias("first_t"))
    )
    return per_gap.groupBy("source_id", "obs_date").agg(
        F.min_by("gap_s", F.struct((-F.col("n")).alias("neg_n"), "first_t")).alias("interval_s"),
        F.sum("n").alias("n_gaps"),
        F.max("n").alias("n_modal"),
    )


def station_days(readings: DataFrame, counter: bool, extra: dict | None = None, max_gap_s: int = DAY_S) -> DataFrame:
    """Ungated station-day totals with reading count, modal interval and coverage, in one pass.

    ``readings`` holds one row per station and timestamp (``source_id,
    obs_time, obs_date, value``). A counter gauge (``counter=True``) sums its
    increments as ``counter_steps`` defines them; an amount gauge sums its
    values (NULLs skipped, 0 when all are NULL).

    Everything up to one row per station-day runs on a single partitioning by
    station and day, sorted once: the in-day lag, a histogram of gaps (count and
    first time of each gap) and the day's aggregate over it. The only per-station step is a window
    over one row per station-day that brings in the last reading of the
    station's latest earlier day; it settles the increment and the gap of the
    day's first reading. The feed is read once, and a station holding a large
    share of all rows never lands whole in one task.

    Returns ``source_id, obs_date, n_readings, rf_mm, interval_s, n_gaps,
    n_modal, coverage`` and one column per entry of ``extra`` (name to aggregate).
    """
    ordered = Window.partitionBy("source_id", "obs_date").orderBy("obs_time")
    whole_day = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    secs = F.unix_seconds("obs_time")
    extra = extra or {}
    s = readings.select(
        "source_id", "obs_date", "obs_time", "value",
        (secs - F.lag(secs).over(ordered)).alias("_gap"),
        F.lag("value").over(ordered).alias("_before"),
        (F.row_number().over(ordered) == 1).alias("_opens"),
        F.lead(F.lit(False), 1, True).over(ordered).alias("_closes"),
        *[agg.over(whole_day).alias(name) for name, agg in extra.items()],
    )
    diff = F.col("value") - F.col("_before")
    amount = F.when((F.col("_gap") <= max_gap_s) & (diff >= 0), diff) if counter else F.col("value")
    # One row per gap value within the day: all sums here are plain numbers, so the readings are sorted only once.
    gaps = s.groupBy("source_id", "obs_date", *extra, "_gap").agg(
        F.count("*").alias("_n"),
        F.sum(amount).alias("_sum"),
        F.min("obs_time").alias("_from"),
        F.max("obs_time").alias("_to"),
        F.max(F.when(F.col("_opens"), F.col("value"))).alias("_first_v"),
        F.max(F.when(F.col("_closes"), F.col("value"))).alias("_last_v"),
    )
    entry = F.when(F.col("_gap").isNotNull(), F.struct(F.col("_gap").alias("gap"), F.col("_n").alias("n"), F.col("_from").alias("t")))
    days = gaps.groupBy("source_id", "obs_date", *extra).agg(
        F.sum("_n").alias("n_readings"),
        F.sum("_sum").alias("_sum"),
        F.struct(F.min("_from").alias("t"), F.max("_first_v").alias("v")).alias("_first"),
        F.struct(F.max("_to").alias("t"), F.max("_last_v").alias("v")).alias("_last"),
        F.collect_list(entry).alias("_hist"),
    )
    days = days.withColumn("_prev", F.lag("_last").over(Window.partitionBy("source_id").orderBy("obs_date")))

    first_t = F.col("_first.t")
    g0 = F.unix_seconds(first_t) - F.unix_seconds("_prev.t")
    total = F.coalesce(F.col("_sum"), F.lit(0.0))
    if counter:
        d0 = F.col("_first.v") - F.col("_prev.v")
        total = total + F.coalesce(F.when((g0 <= max_gap_s) & (d0 >= 0), d0), F.lit(0.0))
    # The first reading's gap joins the histogram; being the day's earliest, it is met first.
    bumped = F.transform(
        "_hist",
        lambda e: F.when(e["gap"] == g0, F.struct(e["gap"].alias("gap"), (e["n"] + 1).alias("n"), first_t.alias("t"))).otherwise(e),
    )
    added = F.concat("_hist", F.array(F.struct(g0.alias("gap"), F.lit(1).cast("long").alias("n"), first_t.alias("t"))))
    hist = (
        F.when(g0.isNull(), F.col("_hist"))
        .when(F.exists("_hist", lambda e: e["gap"] == g0), bumped)
        .otherwise(added)
    )
    best = F.array_min(F.transform(hist, lambda e: F.struct((-e["n"]).alias("neg_n"), e["t"].alias("t"), e["gap"].alias("gap"))))
    days = days.withColumn("_h", hist).withColumn("_best", best)
    return days.select(
        "source_id",
        "obs_date",
        "n_readings",
        total.alias("rf_mm"),
        F.col("_best.gap").alias("interval_s"),
        F.aggregate("_h", F.lit(0).cast("long"), lambda acc, e: acc + e["n"]).alias("n_gaps"),
        (-F.col("_best.neg_n")).alias("n_modal"),
        (F.col("n_readings") * F.col("_best.gap") / F.lit(float(DAY_S))).alias("coverage"),
        *extra,
    )


def gate(days: DataFrame, min_readings: int | None, min_coverage: float = 0.95) -> DataFrame:
    """Keep well-covered station-days."""
    cond = F.col("coverage") >= min_coverage
    if min_readings is not None:
        cond = cond & (F.col("n_readings") >= min_readings)
    return days.where(cond)


def hads_days(feed: DataFrame) -> DataFrame:
    """Ungated HADS station-days."""
    return hads_days_from_usable(usable_hads(feed))


def hads_days_from_usable(rows: DataFrame) -> DataFrame:
    """Ungated HADS station-days from usable rows (``source_id, nws_sid, obs_time, received_at, value``)."""
    return station_days(first_transmission(rows, extra=("nws_sid",)), True, {"nws_sid": F.min("nws_sid")})


def mesonet_days(feed: DataFrame) -> DataFrame:
    """Ungated mesonet station-days."""
    return mesonet_days_from_usable(usable_mesonet(feed))


def mesonet_days_from_usable(rows: DataFrame) -> DataFrame:
    """Ungated mesonet station-days from usable rows (``source_id, obs_time, received_at, value``)."""
    return station_days(first_transmission(rows.select("source_id", "obs_time", "received_at", "value")), False)


def madis_days(feed: DataFrame) -> DataFrame:
    """Ungated MADIS station-days."""
    return station_days(madis_readings(feed), True, {"used_var": F.first("used_var")})


HADS_MIN_READINGS = 23
MADIS_MIN_READINGS = 23
MIN_COVERAGE = 0.95


def hourly_totals(steps: DataFrame, amount: str = "increment") -> DataFrame:
    """Hourly sums on local wall-clock hours; an hour whose increments are all NULL is 0."""
    return (
        steps.withColumn("hour_start", local_hour_start("obs_time"))
        .groupBy("source_id", "hour_start")
        .agg(F.count("*").alias("n_readings"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("rf_mm"))
    )


# ---------------------------------------------------------------- hourly and daily-total feeds

# Airport stations that the NWS feed names by three letters while the station table adds a P.
NWS_SHORT_IDS = ("HJR", "HKO", "HLI", "HMK", "HNL", "HNY", "HOG", "HTO")


def nws_daily(hourly: DataFrame, min_hours: int = 23, short_ids=NWS_SHORT_IDS, prefix: str = "P") -> DataFrame:
    """NWS daily sums on the feed's own dates, gated on hour count, with short ids prefixed.

    No de-duplication: a repeated hourly row counts twice, as in the feed's own totals.
    """
    rows = hourly.dropna(how="any")
    days = rows.groupBy("nwsli", "nws_name", "obs_date").agg(
        F.sum("prec_mm_1hr").alias("rf_mm"), F.count("*").alias("hour_count")
    )
    nwsli = F.when(F.col("nwsli").isin(*short_ids), F.concat(F.lit(prefix), "nwsli")).otherwise(F.col("nwsli"))
    return days.where(F.col("hour_count") >= min_hours).select(
        nwsli.alias("nwsli"), "nws_name", "obs_date", "rf_mm", "hour_count"
    )


def scan_daily_values(scan: DataFrame, dates: list | None = None) -> DataFrame:
    """SCAN totals for the requested dates; repeated rows that disagree keep the smallest."""
    rows = scan.where(F.col("rf_mm").isNotNull())
    if dates is not None:
        rows = rows.where(F.col("obs_date").isin([F.lit(d).cast("date") for d in dates]) if dates else F.lit(False))
    return rows.groupBy("scan_id", "obs_date").agg(F.min("rf_mm").alias("rf_mm"))


# ---------------------------------------------------------------- single days

#: Days before the wanted ones in which nearly every station has reported.
LOOKBACK_DAYS = 3
#: Stations are broadcast up to this many (under 100 bytes each), else joined by shuffle.
MAX_BROADCAST_STATIONS = 200_000


def day_start(day: dt.date) -> F.Column:
    """The first whole second of a local day, as an instant that a scan can be filtered by."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(seconds=LOCAL_OFFSET_S + 1))


def rows_for_days(feed: DataFrame, usable: Callable[[DataFrame], DataFrame], station: str, time: str, days: list[dt.date]) -> DataFrame:
    """The rows of a sub-daily feed on which the station-days of ``days`` depend.

    A day's first reading needs the station's latest earlier day with
    ``usable`` readings. For most stations it lies within ``LOOKBACK_DAYS``, so
    only these days are scanned; history is searched for the other stations
    alone, and not at all when there are none.
    """
    first = min(days)
    since = day_start(first - dt.timedelta(days=LOOKBACK_DAYS))
    recent = feed.where((F.col(time) >= since) & (F.col(time) < day_start(max(days) + dt.timedelta(days=1))))
    seen = usable(recent).groupBy("source_id").agg(F.min("obs_time").alias("_from"))
    open_ids = cut_lineage(seen.where(F.col("_from") >= day_start(first)).select(F.col("source_id").alias("_id")))
    n = open_ids.count()
    if not n:
        return recent

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= MAX_BROADCAST_STATIONS else df

    older = feed.where(F.col(time) < since)
    before = usable(older).join(small(open_ids), F.col("source_id").eqNullSafe(F.col("_id")), "left_semi")
    latest = before.groupBy("source_id").agg(local_day(F.max("obs_time")).alias("_day"))
    same_day = F.col(station).eqNullSafe(F.col("source_id")) & (local_day(time) == F.col("_day"))
    return recent.unionByName(older.join(small(latest), same_day, "left_semi"))


# ---------------------------------------------------------------- lateness


def late_rows(rows: DataFrame, lateness_s: int = DAY_S) -> DataFrame:
    """Flag copies received more than ``lateness_s`` after their local day closed."""
    rows = rows.withColumn("obs_date", local_day("obs_time"))
    delay = F.unix_seconds("received_at") - day_close_seconds("obs_date")
    return rows.withColumn("delay_s", delay).withColumn("late", F.col("delay_s") > lateness_s)


def on_time(feed: DataFrame, time: str, lateness_s: int = DAY_S) -> DataFrame:
    """A feed as it stood before its late rows arrived."""
    columns = [F.col(c) for c in feed.columns]
    rows = late_rows(feed.withColumn("obs_time", F.col(time)), lateness_s)
    return rows.where(~F.coalesce("late", F.lit(False))).select(*columns)
