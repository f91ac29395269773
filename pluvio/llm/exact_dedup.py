"""Exact duplicate search in two passes over a Bloom filter.

Pass one sets the bits of every digest and keeps the bits set at least twice.
Pass two tests each digest against these: only rows that may be repeated are
shuffled and grouped; the others are known to be single and pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.groups import join_groups
from pluvio.llm.text import ascii_lower, filled
from pluvio.session import cut_lineage

#: The filter has 64-bit words: about one per row, and never more than this many.
MAX_FILTER_WORDS = 1 << 20
BITS_PER_ROW = 3


def _bits(digest: Column) -> list[Column]:
    """Numbers from 0 to 63: the bits that a digest sets in its word."""
    h = F.xxhash64(digest, F.lit(1))
    return [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_ROW)]


def _repeated_bits(rows: DataFrame) -> DataFrame:
    """word, mask: the bits of each filter word that at least two rows set."""
    hits = rows.select("_word", F.explode(F.array_distinct(F.array(*_bits(F.col("_digest"))))).alias("_bit"))
    twice = hits.groupBy("_word", "_bit").agg(F.count("*").alias("_n")).where("_n > 1")
    return twice.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_mask"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest id stays (null ids rank
    lowest; of rows with equal ids, one). Returns id_col, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. An empty table gives no rows,
    and other columns of ``docs`` are not read.

    The filter is at most 8 MB however large the corpus. Past its capacity
    more rows are grouped that turn out single; the result stays exact.
    """
    digest = F.unhex(F.sha2(ascii_lower(filled(text_col)), 256))
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("_id"), digest.alias("_digest"), F.monotonically_increasing_id().alias("_row"))
    )
    total = rows.count()
    words = 1 << max(6, min(MAX_FILTER_WORDS, total).bit_length())
    rows = rows.withColumn("_word", F.pmod(F.xxhash64("_digest"), F.lit(min(words, MAX_FILTER_WORDS))))
    own = F.lit(0).cast("long")
    for bit in _bits(F.col("_digest")):
        own = own.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    mask = F.coalesce("_mask", F.lit(0))
    tested = rows.join(F.broadcast(_repeated_bits(rows)), "_word", "left").select(
        "_id", "_digest", "_row", (mask.bitwiseAND(own) == own).alias("_maybe")
    )
    suspects = tested.where("_maybe").drop("_maybe")
    groups = suspects.groupBy("_digest").agg(
        F.max(F.struct("_id", "_row")).alias("_keep"), F.count("*").alias("group_size")
    )
    single = tested.where(~F.col("_maybe")).select(
        "_id", "_digest", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    grouped = join_groups(suspects, groups, "_digest", "group_size", total).select(
        "_id", "_digest", F.col("_keep._id").alias("keep_id"), "group_size", (F.col("_keep._row") == F.col("_row")).alias("kept")
    )
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("_digest")).alias("text_sha256")
    )
