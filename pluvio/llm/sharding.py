"""Reproducible shuffle of a corpus into shards by a keyed permutation of row numbers.

A Feistel network permutes the numbers 0 to n-1 without storing a permutation:
each row's shard and slot follow from its number, the row count and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.groups import number_rows

ROUNDS = 6
#: Walks needed beyond this have a probability below 64**-64; they raise an error instead of going unnoticed.
MAX_WALKS = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to n-1) in a pseudo-random permutation of 0 to n-1.

    Numbers are written as a pair (left, right) on a grid of a * b >= n places
    with a * b - n < a, and the halves are mixed in turn. Results outside 0 to
    n-1 are permuted again until they fall inside (cycle walking).
    """
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    b = max(1, -(-n // a))

    def encrypt(x: Column) -> Column:
        left, right = F.floor(x / b), F.pmod(x, F.lit(b))
        for i in range(0, ROUNDS, 2):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(a)), F.lit(a))
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i + 1)), F.lit(b)), F.lit(b))
        return (left * b + right).cast("long")

    walks = min(a * b - n + 1, MAX_WALKS)
    once = encrypt(number)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(walks)), number.cast("long"),
        lambda x, i: F.when((i > 1) & (x < n), x).otherwise(encrypt(x)),
    )
    inside = F.when(once < n, once).otherwise(walked)
    return F.when(inside < n, inside).otherwise(F.raise_error(F.lit("permutation did not settle")).cast("long"))


def assign_shards(df: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Adds the shard (0 to shards-1) and the slot in it (gapless from 0) of every row.

    Shard sizes differ by one row at most. Reruns over the same rows agree,
    however they are filed. Nulls and empty texts count like other values;
    rows equal in all columns get different slots; an empty table stays empty.
    Columns of ``df`` named like the new ones are replaced.
    """
    df = df.drop(shard, slot)
    numbered, n = number_rows(df, "_number")
    place = F.col("_place")
    return (
        numbered.withColumn("_place", permuted(F.col("_number"), n, seed))
        .withColumns({shard: F.pmod(place, F.lit(shards)).cast("int"), slot: F.floor(place / shards).cast("long")})
        .drop("_number", "_place")
    )
