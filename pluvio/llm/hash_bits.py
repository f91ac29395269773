"""Sets of hashes as bitmaps, small enough for every task: a few other hashes may seem to belong, but none is missed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each hash, so that about one in so many others seems to belong.
BITS_EACH = 16
#: A bitmap takes no more than 128 MB; beyond 60 million hashes more others seem to belong.
MOST_BITS = 1 << 30
#: Bits of one row of Spark's bitmap functions.
ROW_BITS = 1 << 15


class HashBits:
    """The low bits of all ``hashes``, a column of well-mixed long numbers without NULL."""

    def __init__(self, hashes: DataFrame):
        spark, column = hashes.sparkSession, F.col(hashes.columns[0])
        self.size = min(max(ROW_BITS, 1 << (BITS_EACH * hashes.count()).bit_length()), MOST_BITS)
        # Spark's bitmap functions count from 1.
        place = column.bitwiseAND(F.lit(self.size - 1)) + 1
        places = hashes.select(F.bitmap_bucket_number(place).alias("row"), F.bitmap_bit_position(place).alias("bit"))
        # Dealt out before they are put together: bits take less room than part bitmaps.
        rows = places.repartition("row").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
        bits = np.zeros(self.size // 8, np.uint8)
        for row, part in rows.toLocalIterator(prefetchPartitions=True):
            bits[(row - 1) * ROW_BITS // 8 : row * ROW_BITS // 8] = np.frombuffer(part, np.uint8)
        self.bits = spark.sparkContext.broadcast(bits)

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Which of some hashes seem to belong; for use in tasks."""
        place = hashes.view(np.uint64) & np.uint64(self.size - 1)
        return (self.bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def holds(self, column: Column) -> Column:
        """Whether a column's hashes seem to belong."""

        def among(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.among(hashes.to_numpy()))

        return F.pandas_udf(among, "boolean")(column)
