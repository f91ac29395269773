"""Grouped work that stays even when one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import cut_lineage

#: A group is heavy when it holds more than this share of all rows, so there are at most 1,000 heavy groups.
HEAVY_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its row count in ``size``.

    Rows of heavy groups meet a broadcast table of at most 1 / HEAVY_SHARE
    rows where they are; only the rest is shuffled by key, so no task gets
    more than that share of the rows from one key.
    """
    limit = max(1.0, total * HEAVY_SHARE)
    heavy, light = groups.where(F.col(size) > limit), groups.where(F.col(size) <= limit)
    hot = rows.join(F.broadcast(heavy), key)
    cold = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key)
    return hot.unionByName(cold)


#: Parts into which the rows of a group of equal rows are dealt.
PARTS = 1024


def number_rows(df: DataFrame, name: str, buckets: int = 1 << 16) -> tuple[DataFrame, int]:
    """Adds ``name``, a gapless number from 0 over all rows, and returns the row count with it.

    The order is that of a hash of the whole row, so the numbers depend on the
    rows alone, not on files or partitions. Rows are dealt to hash buckets;
    the counts of at most ``buckets`` of them give each its first number.
    Rows equal in every column are interchangeable and share a bucket; a
    bucket that they make heavy is numbered in parts.
    """
    fields = [F.col(f"`{c}`") for c in df.columns]
    low, high, bucket, first, part, heavy = (f"_{name}_{x}" for x in ("low", "high", "bucket", "first", "part", "heavy"))
    keyed = df.withColumns({low: F.xxhash64(*fields), high: F.hash(*fields)}).withColumn(bucket, F.pmod(F.col(low), F.lit(buckets)))
    counts = cut_lineage(keyed.groupBy(bucket).agg(F.count("*").alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    is_heavy = F.col("_n") > max(1.0, total * HEAVY_SHARE)

    def before(*order: str, within: tuple[str, ...] = ()) -> Column:
        """How many rows come earlier, from a table of counts."""
        earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(earlier), F.lit(0))

    placed = keyed.join(F.broadcast(counts.select(bucket, before(bucket).alias(first), is_heavy.alias(heavy))), bucket)
    place = F.row_number().over(Window.partitionBy(bucket).orderBy(low, high)) - 1
    numbered = placed.where(~F.col(heavy)).withColumn(name, (F.col(first) + place).cast("long"))
    if not counts.where(is_heavy).isEmpty():
        # Stored, so that a row stays in its part when tasks are run again.
        dealt = cut_lineage(placed.where(heavy).withColumn(part, F.pmod(F.monotonically_increasing_id(), F.lit(PARTS))))
        key = (bucket, low, high, part)
        sizes = dealt.groupBy(*key).agg(F.count("*").alias("_n"))
        starts = sizes.select(*key, before(low, high, part, within=(bucket,)).alias("_start"))
        place = F.row_number().over(Window.partitionBy(*key).orderBy(low)) - 1
        rows = dealt.join(starts, list(key)).withColumn(name, (F.col(first) + F.col("_start") + place).cast("long"))
        numbered = numbered.unionByName(rows.drop(part, "_start"))
    return numbered.drop(low, high, bucket, first, heavy), total


def unit_interval(*columns: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


#: Keys of rows to leave out are broadcast up to this many (about 50 bytes each), else joined by shuffle.
MAX_BROADCAST_KEYS = 2_000_000


def _matching(docs: DataFrame, keys: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    listed = keys.select(F.col(id_col).alias("_key_id"), F.col("text_hash").alias("_key_hash")).distinct()
    if listed.count() <= MAX_BROADCAST_KEYS:
        listed = F.broadcast(listed)
    same = F.col(id_col).eqNullSafe(F.col("_key_id")) & (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col("_key_hash"))
    return docs.join(listed, same, how)


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose id and text are listed in ``keys`` by id_col and ``text_hash``."""
    return _matching(docs, keys, "left_anti", id_col, text_col)


def only_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``without_rows`` leaves out."""
    return _matching(docs, keys, "left_semi", id_col, text_col)
