"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis, 2006). Within a source, documents are taken in the
order of their keys until the words taken reach the source's budget. A target
above the source's size is first met by whole passes over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.groups import unit_interval
from pluvio.llm.text import filled

KEY_BUCKETS = 1024


def quality_weight(text: str, size: str) -> Column:
    """1 for plain prose, falling with the share of marks typical of tables, spam and markup."""
    marks = F.regexp_count(filled(text), F.lit(r"[|%#$&*!<>{}\\]+"))
    return 1 / (1 + marks / F.greatest(F.col(size), F.lit(1)))


def source_targets(sizes: DataFrame, share: float, cap: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``source_weight``.

    The targets share ``share`` times all sizes in proportion to the weights;
    none exceeds ``cap`` times its source's size, and what a source cannot take
    goes to the others by weight. With sources in the order in which they reach
    their caps, the common level is the largest of those that follow from
    capping the first 0, 1, 2, ... of them.
    """
    ordered = Window.orderBy(F.col("_cap") / F.col("source_weight"), "source_weight", "_source")
    before, onward = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    capped = sizes.withColumn("_cap", F.col("source_size") * cap).withColumn("_all", F.sum("source_size").over(everywhere) * share)
    level = (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("source_weight").over(onward)
    levelled = capped.withColumn("_level", level).withColumn("_level", F.max("_level").over(everywhere))
    target = F.least(F.col("_cap"), F.col("source_weight") * F.col("_level")).cast("double")
    return levelled.withColumn("target", target).drop("_cap", "_all", "_level")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``source_weight``: the weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("source_weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    size: str = "size",
    quality: str = "quality",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    cap: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how often the mix takes the document) to every row.

    ``size`` is a document's length in words and ``quality`` a positive weight.
    A source's taken words miss its target by half of one document at most.
    Null is a source of its own; sizes of 0 cost nothing; equal rows may be
    taken differently often; an empty table stays empty. Columns of ``docs``
    named like the new ones are replaced.

    Keys are cut into ``KEY_BUCKETS`` ranges per source, and the prefix sum is
    that of the range plus a running sum within it, so a source with most of
    the rows is spread over as many groups.
    """
    docs = docs.drop("source_size", "target", "copies")
    names = docs.columns
    fields = [F.col(f"`{c}`") for c in names]
    key = -F.log(unit_interval(*fields, F.lit(seed))) / F.col(quality)
    # Grows with the key, and spreads the keys of low and high weights alike.
    bucket = F.least(F.floor(F.col("_key") / (1 + F.col("_key")) * KEY_BUCKETS), F.lit(KEY_BUCKETS - 1)).cast("int")
    keyed = docs.withColumn("_source_key", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
    keyed = keyed.withColumn("_key", key).withColumn("_bucket", bucket)
    ranges = keyed.groupBy("_source_key", "_bucket").agg(F.sum(size).alias("_range_size"), F.first(source).alias("_source"))
    sizes = ranges.groupBy("_source_key").agg(F.sum("_range_size").alias("source_size"), F.first("_source").alias("_source"))
    targets = source_targets(cyclic_weights(sizes, weights), share, cap).select("_source_key", "source_size", "target")
    earlier = Window.partitionBy("_source_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_source_key", "_bucket", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)).alias("_start"))
    placed = keyed.join(starts.join(targets, "_source_key"), ["_source_key", "_bucket"])
    running = Window.partitionBy("_source_key", "_bucket").orderBy("_key", F.hash(*fields)).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_start") + F.sum(size).over(running) - F.col(size) / 2
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    budget = F.col("target") - F.col("_passes") * F.col("source_size")
    chosen = (F.col("_middle") <= budget) & (budget > 0)
    return (
        placed.withColumn("_middle", middle)
        .withColumn("_passes", passes)
        .withColumn("copies", (F.col("_passes") + chosen.cast("int")).cast("int"))
        .select(*fields, "source_size", "target", "copies")
    )
