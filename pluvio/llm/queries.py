"""The corpus operators applied to whole tables; each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontamination import find_leaks
from pluvio.llm.exact_dedup import mark_copies
from pluvio.llm.langid import identify_language, train_language_model
from pluvio.llm.licenses import phrase, scan_licenses
from pluvio.llm.main_text import extract_main_text
from pluvio.llm.manifest import leaf_digest, seal_rows
from pluvio.llm.mixing import mix_sources, quality_weight
from pluvio.llm.negatives import mine_hard_negatives
from pluvio.llm.passages import repeated_passages
from pluvio.llm.quality import LineModel, score_quality, train_line_model
from pluvio.llm.sharding import assign_shards
from pluvio.llm.simhash import near_duplicates
from pluvio.llm.text import ascii_lower, filled, token_count
from pluvio.session import cut_lineage, data_path

#: Licence phrases whose every place is counted.
LICENSE_PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)
SHARDS = 40
#: Bytes that a row takes in a shard besides its text.
ROW_OVERHEAD = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, LICENSE_PHRASES).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into 40 shards of equal row counts."""
    text = filled("text")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(cut_lineage(rows), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return mark_copies(_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = _table(spark, data_dir, "documents").withColumn("size", token_count("text"))
    rows = cut_lineage(docs.select("doc_id", "source", "size", quality_weight("text", "size").alias("quality")))
    mixed = mix_sources(rows)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with its numbers and names changed."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _remainder(divisor: int):
    """The checksum of a document's id, modulo ``divisor``; null ids count as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_remainder(4) == 2).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def quality_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learns from the labelled documents whose id's checksum is not divisible by 5."""
    return train_line_model(docs, labels.where(_remainder(5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, _table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by fingerprints of three-word shingles at most two bits apart."""
    found = near_duplicates(_table(spark, data_dir, "documents"), width=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across documents."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a manifest of the corpus, tested with a third of the texts lower-cased."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*columns, F.col("text"))
    tampered = F.when(_remainder(3) == 0, leaf_digest(*columns, ascii_lower(F.col("text")))).otherwise(leaf)
    return seal_rows(_table(spark, data_dir, "documents"), leaf, tampered)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector takes the next label, as if it were labelled wrongly."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", relabelled)
    return mine_hard_negatives(vectors, anchors=F.col("vec_id") % 100 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
