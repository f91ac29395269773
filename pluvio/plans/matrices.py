"""Station-by-day matrices of the published measures, and the portal records taken from them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.plans.fill import FILL_MONTH
from pluvio.plans.spatial import Spatial, forest_scorer, qc_forests
from pluvio.session import cut_lineage
from pluvio.sources import files, sinks

STATION_META = ["station_name", "observer", "network", "island", "nesdis_id", "scan_id", "nws_id", "smart_node_id", "elev_m", "lat", "lon"]
DAILY_MEASURES = ["raw", "source", "flag", "probability", "screened"]


def _cells(rows: DataFrame, **values: Column) -> DataFrame:
    """measure, skn, obs_date, value: one row per measure and present value, as text."""
    each = [F.struct(F.lit(name).alias("measure"), value.cast("string").alias("value")) for name, value in values.items()]
    return rows.select("skn", "obs_date", F.inline(F.array(*each))).where("value is not null").select("measure", "skn", "obs_date", "value")


def daily_cells(merged: DataFrame, screening: DataFrame) -> DataFrame:
    """The values that a day's merge and screening give: raw, source, flag, probability and screened."""
    raw = _cells(merged.where("rf_mm is not null"), raw=F.col("rf_mm"), source=F.col("provider"))
    stays = F.when(F.col("status") != "removed", F.col("rf_mm"))
    return raw.union(_cells(screening, flag=F.col("flagged").cast("int"), probability=F.col("score"), screened=stays))


def filled_cells(filled: DataFrame) -> DataFrame:
    return _cells(filled, filled=F.col("rf_mm"))


def daily_matrix_export(spark: SparkSession, base, month: str = FILL_MONTH, model_dir: str | None = None) -> DataFrame:
    """Six station-by-day matrices of a month, stacked, with station metadata and columns ``d01`` to ``d31``.

    ``raw`` values and their ``source``; ``flag`` and ``probability`` of being bad by
    the forests in ``model_dir`` (default: newly trained ones); ``screened``
    values; and ``filled`` ones, where removed values are gaps too. Values are text.
    """
    job = Spatial(spark, base, [month], screened=True)
    job.scorer = forest_scorer(qc_forests(job, model_dir))
    cells = daily_cells(job.merged, job.screening).union(filled_cells(job.filled()))
    cells = cells.where(F.date_format("obs_date", "yyyy-MM") == month)
    day = F.dayofmonth("obs_date")
    wide = cells.groupBy("measure", "skn").agg(*[F.max(F.when(day == d, F.col("value"))).alias(f"d{d:02}") for d in range(1, 32)])
    return wide.join(job.stations.select("skn", *STATION_META), "skn").select(
        "measure", "skn", *STATION_META, *[f"d{d:02}" for d in range(1, 32)]
    )


def write_day_columns(cells: DataFrame, stations: DataFrame, out: str, measures: list[str], days: list | None = None) -> None:
    """Puts days of some measures into the stored matrices of their months; ``days`` (default: those of ``cells``) without values end up empty."""
    if not days:
        days = [r[0] for r in cells.select("obs_date").distinct().collect()]
    labels = sorted(f"X{str(d).replace('-', '.')}" for d in days)
    cells = cut_lineage(cells.withColumn("label", F.date_format("obs_date", "'X'yyyy.MM.dd")))
    for month in sorted({label[1:8] for label in labels}):
        columns = [label for label in labels if label[1:8] == month]
        path = os.path.join(out, "day_matrices", f"month={month.replace('.', '-')}")
        sinks.replace_columns(cells, stations.select("skn", *STATION_META), path, measures, columns)


def write_month_columns(totals: DataFrame, stations: DataFrame, out: str, months: list[str]) -> None:
    """Puts station months into the stored matrices of their years."""
    cells = _cells(totals.withColumnRenamed("month", "obs_date"), monthly=F.col("rf_mm"))
    cells = cut_lineage(cells.withColumn("label", F.date_format("obs_date", "'X'yyyy.MM")))
    for year in sorted({month[:4] for month in months}):
        columns = sorted(f"X{month.replace('-', '.')}" for month in months if month[:4] == year)
        path = os.path.join(out, "month_matrices", f"year={year}")
        sinks.replace_columns(cells, stations.select("skn", *STATION_META), path, ["monthly"], columns)


#: Matrices that the portal shows: table, measure, and the period and fill of its records.
PORTAL_MEASURES = [("day_matrices", "raw", "day", "raw"), ("day_matrices", "filled", "day", "partial"), ("month_matrices", "monthly", "month", "partial")]
PORTAL_RECORD = "station_id string, datatype string, production string, period string, fill string, date date, value double"


def portal_row(rows: DataFrame, period: str, fill: str, date: str, value: str) -> DataFrame:
    """Portal records of the values present in ``rows``."""
    return rows.where(F.col(value).isNotNull()).select(
        F.col("skn").alias("station_id"), F.lit("***").alias("datatype"), F.lit("new").alias("production"),
        F.lit(period).alias("period"), F.lit(fill).alias("fill"), F.col(date).alias("date"), F.col(value).cast("double").alias("value"),
    )


def load_portal(spark: SparkSession, out: str) -> int:
    """Adds the published matrices' values to the portal's records and returns how many were new; a loaded record stays as it is."""
    records = spark.createDataFrame([], PORTAL_RECORD)
    for table, measure, period, fill in PORTAL_MEASURES:
        for part in files.child_names(spark, os.path.join(out, table)):
            if f"measure={measure}" not in files.child_names(spark, os.path.join(out, table, part)):
                continue
            # Each month has day columns of its own.
            wide = spark.read.parquet(os.path.join(out, table, part)).where(F.col("measure") == measure)
            records = records.union(portal_row(sinks.read_wide(wide, ["skn"]), period, fill, "obs_date", "value"))
    path = os.path.join(out, "portal_records")
    if files.exists(spark, path):
        loaded = spark.read.schema(PORTAL_RECORD).parquet(path)
        records = records.join(loaded, ["station_id", "period", "fill", "date"], "left_anti").select(*loaded.columns)
    new = cut_lineage(records)
    new.write.mode("append").parquet(path)
    return new.count()


def portal_records(spark: SparkSession, base, months=("2024-01", "2024-02")) -> DataFrame:
    """One record per published value for the data portal: raw days, filled days and monthly totals."""
    job = Spatial(spark, base, months, screened=True)
    parts = [
        portal_row(job.merged, "day", "raw", "obs_date", "rf_mm"), portal_row(job.filled(), "day", "partial", "obs_date", "rf_mm"),
        portal_row(job.totals(), "month", "partial", "month", "rf_mm"),
    ]
    return parts[0].union(parts[1]).union(parts[2])
