"""Each stage of the corpus pipeline on odd rows and columns with awkward names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "source", "lang", "target", "copies", "source_size", "a.b", "_score"]
SCHEMA = "doc_id long, text string, source string, lang string, target string, copies string, source_size string, `a.b` string, _score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["rain", "falls", "on", "hills", "and", "rivers", "rise"]) + str(rng.randint(0, 99)) for _ in range(60)) + "." for _ in range(40)]
    texts = [*good, good[0], None, "", *["$$$ | %%% buy | now &&&"] * 5]
    rows = [(i, text, f"s{i % 2}" if i % 5 else None, "en", "t", "c", "z", "d", "q") for i, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[3]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 41)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(good[7].split()[5:45])), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_keep_columns_and_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        wanted = COLUMNS if name != "sharding" else [*COLUMNS, "shard", "slot"]
        assert out.columns == wanted, name
        rows = out.collect()
        assert rows and {tuple(r)[: len(COLUMNS)] for r in rows} <= known, name
        if name == "decontamination":
            assert 7 not in {r.doc_id for r in rows} and len(rows) == docs.count() - 1
        if name != "quality":
            assert stage(spark, docs.limit(0), folder).count() == 0, name
