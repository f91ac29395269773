"""Corpus preparation in five stages, from raw documents to shuffled shards.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the ``labels`` and ``benchmark`` tables. All stages but the last
return the columns of the documents, whatever they are called.

Null texts count as empty; repeated rows are kept or dropped like any others,
except that one of each group of copies stays; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontamination import find_leaks
from pluvio.llm.groups import without_rows
from pluvio.llm.mixing import mix_sources, quality_weight
from pluvio.llm.quality import score_quality
from pluvio.llm.queries import LEAST_QUALITY, SHARDS, quality_model
from pluvio.llm.sharding import assign_shards
from pluvio.llm.simhash import near_duplicates, one_of_each
from pluvio.llm.text import token_count
from pluvio.session import cut_lineage, data_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled documents among these."""
    model = quality_model(docs, spark.read.parquet(data_path(data_dir, "labels")))
    # Longer than any name in use.
    score = f"{max(docs.columns, key=len)}_score"
    return score_quality(docs, model, name=score).where(F.col(f"`{score}`") >= LEAST_QUALITY).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each(docs, near_duplicates(docs, width=3, max_distance=2))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_rows(docs, find_leaks(docs, spark.read.parquet(data_path(data_dir, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    sized = docs.select(row, "source", "text", token_count("text").alias("size"))
    mixed = mix_sources(sized.select("_doc", "source", "size", quality_weight("text", "size").alias("quality")))
    return mixed.where("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every document its shard and slot in a reproducible shuffle."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
