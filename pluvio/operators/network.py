"""Provider ids, the priority merge of daily totals, and station state.

The station table is a dimension: the crosswalk built from it has a few rows
per station, so joins against it are left to adaptive execution, which
broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import region_of_island

# Providers in merge priority, best first.
PROVIDER_PRIORITY = ("synoptic", "hads", "nws", "madis", "scan")
# Which station-table column holds each provider's station id.
PROVIDER_ID_COLUMN = {"hads": "nesdis_id", "scan": "scan_id", "synoptic": "nws_id", "nws": "nws_id", "madis": "nws_id"}
ACTIVE_DAYS = 730
MAX_DAILY_MM = 500.0


def crosswalk(stations: DataFrame, id_columns: dict[str, str] = PROVIDER_ID_COLUMN) -> DataFrame:
    """Long map ``(provider, source_id, skn)``; blank or NULL ids give nothing; ids kept as stored."""
    pairs = F.array(*[F.struct(F.lit(p).alias("provider"), F.col(c).alias("source_id")) for p, c in id_columns.items()])
    long = stations.select("skn", F.explode(pairs).alias("p")).select("p.provider", "p.source_id", "skn")
    return long.where(F.col("source_id").isNotNull() & (F.trim("source_id") != "")).distinct()


def candidates(provider_daily: dict[str, DataFrame]) -> DataFrame:
    """Union of provider daily totals as ``(provider, source_id, obs_date, rf_mm)``, values present."""
    out = None
    for provider, df in provider_daily.items():
        part = df.select(F.lit(provider).alias("provider"), "source_id", "obs_date", "rf_mm").where(
            F.col("rf_mm").isNotNull()
        )
        out = part if out is None else out.unionByName(part)
    return out


def mapped(cands: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Candidates with their station key; unmatched ids drop, an id of two stations feeds both."""
    return cands.join(xwalk, ["provider", "source_id"], "inner")


def priority_rank(provider, order=PROVIDER_PRIORITY) -> F.Column:
    provider = F.col(provider) if isinstance(provider, str) else provider
    return F.array_position(F.array(*[F.lit(p) for p in order]), provider)


def merge_by_priority(mapped_cands: DataFrame, order=PROVIDER_PRIORITY) -> DataFrame:
    """One value per station and day from the best provider; ties go to the smallest id.

    A single grouped ``min_by`` per station-day (partial aggregation before the
    shuffle). Also returns the provider spread for the agreement audit.
    """
    key = F.struct(
        priority_rank("provider", order).alias("rank"), F.col("source_id"), F.col("rf_mm")
    )
    pick = F.struct("rf_mm", "provider", "source_id")
    return mapped_cands.groupBy("skn", "obs_date").agg(
        F.min_by(pick, key).alias("best"),
        F.size(F.collect_set("provider")).alias("n_providers"),
        F.min("rf_mm").alias("min_mm"),
        F.max("rf_mm").alias("max_mm"),
    )


def unknown_days(cands: DataFrame, xwalk: DataFrame) -> DataFrame:
    """The days on which each provider id that the station table lacks reported."""
    known = xwalk.select("provider", "source_id").distinct()
    return cands.join(known, ["provider", "source_id"], "left_anti").select("provider", "source_id", "obs_date").distinct()


def unknown_ids(cands: DataFrame, xwalk: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Provider ids that report but are absent from the station table, with their latest date."""
    reg = register(unknown_days(cands, xwalk))
    if previous is not None:
        reg = (
            reg.unionByName(previous.select("provider", "source_id", "last_date", "n_days"))
            .groupBy("provider", "source_id")
            .agg(F.max("last_date").alias("last_date"), F.max("n_days").alias("n_days"))
        )
    return reg


def register(days: DataFrame) -> DataFrame:
    """Latest date and number of days per unknown id; one row per id and day goes in."""
    return days.groupBy("provider", "source_id").agg(F.max("obs_date").alias("last_date"), F.count("obs_date").alias("n_days"))


def source_counts(mapped_cands: DataFrame, merged: DataFrame, order=PROVIDER_PRIORITY) -> DataFrame:
    """Stations per provider and day before and after the merge, with SUBTOTAL and TOTAL rows."""
    before = mapped_cands.groupBy("obs_date", "provider").agg(F.countDistinct("skn").alias("station_count"))
    after = merged.groupBy("obs_date", "provider").agg(F.countDistinct("skn").alias("unique_count"))
    dates = merged.groupBy("obs_date").agg(F.countDistinct("skn").alias("total"))
    grid = dates.select("obs_date", F.explode(F.array(*[F.lit(p) for p in order])).alias("provider"))
    per = (
        grid.join(before, ["obs_date", "provider"], "left")
        .join(after, ["obs_date", "provider"], "left")
        .select(
            "obs_date",
            F.col("provider").alias("datastream"),
            F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
            F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
        )
    )
    sub = per.groupBy("obs_date").agg(
        F.lit("SUBTOTAL").alias("datastream"),
        F.sum("station_count").cast("long").alias("station_count"),
        F.sum("unique_count").cast("long").alias("unique_count"),
    )
    tot = dates.select(
        "obs_date", F.lit("TOTAL").alias("datastream"), F.col("total").alias("station_count"), F.col("total").alias("unique_count")
    )
    return per.unionByName(sub).unionByName(tot)


def latest(*states: DataFrame) -> DataFrame:
    """The latest date per station over several last-seen states."""
    rows = [s.select("skn", "last_rf_date") for s in states]
    return reduce(DataFrame.union, rows).groupBy("skn").agg(F.max("last_rf_date").alias("last_rf_date"))


def last_seen(merged: DataFrame, previous: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest date with a raw value per station, merged with earlier state and metadata."""
    new = merged.groupBy("skn").agg(F.max("obs_date").alias("new_date"))
    both = previous.select("skn", F.col("last_rf_date").alias("old_date")).join(new, "skn", "full")
    state = both.select("skn", F.greatest("old_date", "new_date").alias("last_rf_date"))
    meta = stations.select("skn", "station_name", "island", "network", "lat", "lon")
    return state.join(meta, "skn", "left")


def station_regions(stations: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    return stations.select(
        "skn", F.upper(F.trim("island")).alias("island_code"), region_of_island("island", mapping).alias("region")
    )


def activity(state: DataFrame, as_of, active_days: int = ACTIVE_DAYS) -> DataFrame:
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_rf_date")).cast("int")
    return state.select("skn", "last_rf_date", days.alias("days_since"), (days <= active_days).alias("active"))


def first_of_month(m) -> dt.date:
    """First day of a month given as a date or as 'YYYY-MM' / 'YYYY-MM-DD' text."""
    if isinstance(m, dt.date):
        return m.replace(day=1)
    text = str(m)
    return dt.date.fromisoformat(text if len(text) == 10 else text + "-01").replace(day=1)


def month_bounds(months, as_of=None) -> list[tuple[dt.date, dt.date]]:
    """``[(first day, run date)]`` per month; the run date defaults to the month's last day."""
    out = []
    for m in months:
        first = first_of_month(m)
        end = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        run = end if as_of is None else min(end, dt.date.fromisoformat(str(as_of)))
        out.append((first, run))
    return out


def months_column(bounds: list[tuple[dt.date, dt.date]]) -> F.Column:
    """A literal array of ``struct(month, as_of)``; months are parameters, never a joined table."""
    return F.array(*[F.struct(F.lit(a).alias("month"), F.lit(b).alias("as_of")) for a, b in bounds])


def station_calendar(
    values: DataFrame, state: DataFrame, bounds, active_days: int = ACTIVE_DAYS, reported: DataFrame | None = None
) -> DataFrame:
    """Every station active at each month's run date, or reporting in the month, on every day.

    ``values`` is ``(skn, obs_date, rf_mm)``, the value each row carries;
    ``reported`` (default ``values``) decides which stations reported in the
    month. Returns ``month, as_of, skn, obs_date, rf_mm, observed``.
    """
    months = months_column(bounds)
    active = (
        state.select("skn", "last_rf_date", F.explode(months).alias("m"))
        .where(F.datediff("m.as_of", "last_rf_date") <= active_days)
        .select("skn", "m.month", "m.as_of")
    )
    as_of_by_month = F.map_from_entries(F.transform(months, lambda m: F.struct(m["month"], m["as_of"])))
    month = F.trunc("obs_date", "month")
    reporting = (
        (values if reported is None else reported)
        .where(F.col("rf_mm").isNotNull())
        .select("skn", month.alias("month"))
        .withColumn("as_of", F.element_at(as_of_by_month, F.col("month")))
        .where(F.col("as_of").isNotNull())
    )
    who = active.unionByName(reporting).distinct()
    days = who.select("month", "as_of", "skn", F.explode(F.sequence("month", "as_of")).alias("obs_date"))
    cal = days.join(values.select("skn", "obs_date", "rf_mm"), ["skn", "obs_date"], "left")
    return cal.withColumn("observed", F.col("rf_mm").isNotNull())


def range_check(merged: DataFrame, max_mm: float = MAX_DAILY_MM) -> DataFrame:
    """Amounts above ``max_mm`` become NULL; ``capped`` marks them."""
    return merged.select(
        "skn",
        "obs_date",
        F.when(F.col("rf_mm") <= max_mm, F.col("rf_mm")).alias("rf_mm"),
        (F.col("rf_mm") > max_mm).alias("capped"),
    )


def top_days(values: DataFrame, k: int = 5) -> DataFrame:
    """The k wettest station-days per region and month; ties by station then date."""
    w = Window.partitionBy("region", "month").orderBy(F.col("rf_mm").desc(), "skn", "obs_date")
    ranked = values.withColumn("month", F.trunc("obs_date", "month")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("region", "month", F.col("rank").cast("int"), "skn", "obs_date", "rf_mm")
