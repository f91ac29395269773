"""Late readings carried through to monthly totals.

A late reading changes station-days. These change the screening of their
region-days, what donors give to other stations' gaps, and so station months
that may not belong to the late station at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import DAY_S
from pluvio.operators import screening as SC
from pluvio.plans.fill import DEFAULT_MONTHS
from pluvio.plans.network import REVISION_MM, on_time_tables, revisions
from pluvio.plans.spatial import Spatial
from pluvio.session import cut_lineage
from pluvio.sources.tables import Tables


def screen_revised(first: Spatial, final: Spatial, revised: DataFrame) -> DataFrame:
    """The screening of ``final``, which differs from ``first`` in the station-days ``revised``.

    A region-day is screened by its own stations alone, so only those with a
    revised station are screened again.
    """
    key = ["region", "obs_date"]
    touched = cut_lineage(revised.join(final.regions.where("region is not null"), "skn").select(*key).distinct())
    months = [start for start, _ in final.bounds]
    points = final._located(final.reporting().where(F.trunc("obs_date", "month").isin(months)).join(touched, key, "left_semi"))
    again = SC.screen(points, final.scorer)[0]
    return cut_lineage(first.screening.join(touched, key, "left_anti").select(*again.columns).union(again))


def total_changes(first: DataFrame, final: DataFrame) -> DataFrame:
    """Station months that differ between two tables of monthly totals: added, removed or changed."""
    before, after = first.select("skn", "month", F.col("rf_mm").alias("first_mm")), final.select("skn", "month", F.col("rf_mm").alias("final_mm"))
    change = (
        F.when(F.col("first_mm").isNull(), "added")
        .when(F.col("final_mm").isNull(), "removed")
        .when(F.abs(F.col("first_mm") - F.col("final_mm")) > REVISION_MM, "changed")
    )
    both = before.join(after, ["skn", "month"], "full").withColumn("change", change).where("change is not null")
    return both.select("skn", "month", "change", "first_mm", "final_mm")


def late_month_rerun(spark: SparkSession, base, months=DEFAULT_MONTHS, lateness_s: int = DAY_S) -> DataFrame:
    """Station months whose total changes once late readings are in.

    Beside both totals, ``n_revised`` counts the station's own revised days; it is
    0 where only a donor or neighbour changed.
    """
    t = base if isinstance(base, Tables) else Tables(spark, base)
    first, final = (Spatial(spark, tables, months, screened=True) for tables in (on_time_tables(t, lateness_s), t))
    revised = cut_lineage(revisions(first.merged, final.merged).select("skn", "obs_date"))
    final.screening = screen_revised(first, final, revised)
    days = revised.groupBy("skn", F.trunc("obs_date", "month").alias("month")).agg(F.count("*").cast("int").alias("n_revised"))
    changes = total_changes(first.totals(), final.totals()).join(days, ["skn", "month"], "left")
    return changes.select("skn", "month", "change", "first_mm", "final_mm", F.coalesce("n_revised", F.lit(0)).alias("n_revised"))
