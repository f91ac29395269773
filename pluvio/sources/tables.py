"""Reading the network's tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import data_path


class Tables:
    """Lazy access to the Parquet tables of one data folder, by table name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(data_path(self.base, name))
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with some tables replaced by the given DataFrames."""
        other = Tables(self.spark, self.base)
        other._cache = {**self._cache, **tables}
        return other

    @cached_property
    def grid_spec(self):
        from pluvio.operators.grid import GridSpec

        return GridSpec.from_table(self["grid_spec"])
