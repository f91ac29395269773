"""Station last-seen dates and the unknown-station register kept current from arriving daily totals.

Provider daily totals arrive as a file stream; the station table is static.
Each micro-batch maps ids to stations, folds the batch's latest dates into
the state (the later date wins) and records ids the station table lacks.
State is rewritten as a new version per batch, so a restart resumes from
the last completed version and a rerun reproduces the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources import files


STATE_SCHEMA = "skn string, last_rf_date date"
SEEN_SCHEMA = "provider string, source_id string, obs_date date"


class LastSeenStream:
    """Foreach-batch handler folding daily totals into the last-seen state and the register."""

    def __init__(self, spark: SparkSession, work: str, crosswalk: DataFrame, prior: DataFrame):
        self.spark = spark
        self.work = work
        self.crosswalk = crosswalk
        self.prior = prior

    def _latest(self, name: str) -> str | None:
        root = os.path.join(self.work, name)
        versions = sorted(int(d.split("=", 1)[1]) for d in files.child_names(self.spark, root) if d.startswith("version="))
        return os.path.join(root, f"version={versions[-1]}") if versions else None

    def state(self) -> DataFrame:
        path = self._latest("state")
        if path is None:
            return self.prior.select("skn", "last_rf_date")
        return self.spark.read.schema(STATE_SCHEMA).parquet(path)

    def seen_unknown(self) -> DataFrame:
        path = self._latest("unknown_seen")
        if path is None:
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        return self.spark.read.schema(SEEN_SCHEMA).parquet(path)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        cands = batch.where(F.col("rf_mm").isNotNull()).select("provider", "source_id", "obs_date")
        mapped = cands.join(self.crosswalk, ["provider", "source_id"])
        newest = mapped.groupBy("skn").agg(F.max("obs_date").alias("last_rf_date"))
        state = self.state().unionByName(newest).groupBy("skn").agg(F.max("last_rf_date").alias("last_rf_date"))
        state.write.mode("overwrite").parquet(os.path.join(self.work, "state", f"version={epoch + 1}"))
        known = self.crosswalk.select("provider", "source_id").distinct()
        unknown = cands.join(known, ["provider", "source_id"], "left_anti").distinct()
        seen = self.seen_unknown().unionByName(unknown).distinct()
        seen.write.mode("overwrite").parquet(os.path.join(self.work, "unknown_seen", f"version={epoch + 1}"))


def stage_daily(candidates: DataFrame, folder: str) -> None:
    """Lay provider daily totals out as arriving files, one folder per day."""
    (
        candidates.select("provider", "source_id", "obs_date", "rf_mm")
        .repartition("obs_date")
        .write.mode("overwrite")
        .partitionBy("obs_date")
        .parquet(folder)
    )


def run_last_seen(spark: SparkSession, daily_folder: str, work: str, crosswalk: DataFrame, prior: DataFrame,
                  stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the stream over the available files; return (last-seen state with metadata, unknown register)."""
    handler = LastSeenStream(spark, work, crosswalk, prior)
    schema = "provider string, source_id string, rf_mm double, obs_date date"
    q = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 8)
        .parquet(daily_folder)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(work, "_checkpoints", "last_seen"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    state = handler.state()
    meta = stations.select("skn", "station_name", "island", "network", "lat", "lon")
    out = state.join(meta, "skn", "left").select("skn", "last_rf_date", "station_name", "island", "network", "lat", "lon")
    seen = handler.seen_unknown()
    register = seen.groupBy("provider", "source_id").agg(
        F.max("obs_date").alias("last_date"), F.countDistinct("obs_date").alias("n_days")
    )
    return out, register

