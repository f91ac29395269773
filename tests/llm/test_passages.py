"""Shared passages wherever they stand, compared with a search of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pluvio.llm import passages
from pluvio.llm.hash_bits import HashBits
from pluvio.llm.passages import LEAST_REACH, repeated_passages

WORDS = [f"word{i}" for i in range(5000)]
SCHEMA = "doc_id long, text string"


def spread(rng: random.Random, words: list[str], low: int = 8, high: int = 40) -> list[str]:
    """The words with a full stop after some of them."""
    out, left = list(words), rng.randint(low, high)
    for i in range(len(out)):
        left -= 1
        if left == 0:
            out[i] += "."
            left = rng.randint(low, high)
    return out


def test_passages_inside_sentences_are_found(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for i in range(60):
        passage = rng.choices(WORDS, k=rng.randint(50, 90))
        if i % 3:
            passage = spread(rng, passage)
        for _ in range(2):
            before, after = (spread(rng, rng.choices(WORDS, k=rng.randint(0, 60))) for _ in range(2))
            text = " ".join([*before, *passage, *after])
            start = len(" ".join(before)) + bool(before)
            expected[len(rows)] = (start, start + len(" ".join(passage)), len(passage))
            rows.append((len(rows), text))
    rows += [(1000 + i, " ".join(spread(rng, rng.choices(WORDS, k=200)))) for i in range(40)]
    found = {}
    for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert set(found) <= set(expected)
    assert len(found) >= 0.95 * len(expected)
    close = 0
    for doc, parts in found.items():
        begin, end, _ = expected[doc]
        text = rows[doc][1]
        assert all(r.n_words == len(text[r.begin : r.end].split()) for r in parts)
        # Up to two words at either end may be left, and a similar paragraph may bring in a few others.
        left = min(len(text[begin : max(begin, r.begin)].split()) + len(text[min(end, r.end) : end].strip(".").split()) for r in parts)
        assert all(len(text[r.begin : begin].split()) + len(text[end : r.end].split()) <= 6 for r in parts)
        close += left <= 2 * (LEAST_REACH - 1)
    assert close >= 0.95 * len(found)


def test_a_changed_word_does_not_end_a_passage(spark):
    rng = random.Random(6)
    passage = rng.choices(WORDS, k=70)
    other = [*passage[:35], "changed", *passage[36:]]
    rows = [(i, " ".join([*rng.choices(WORDS, k=30), *p, *rng.choices(WORDS, k=30)])) for i, p in enumerate((passage, other))]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == [0, 1]
    assert all(70 - 2 * (LEAST_REACH - 1) <= r.n_words <= 70 for r in found)


@pytest.mark.parametrize("crowd", [20, 1000])
def test_similar_sentences_are_found_among_others_with_the_same_phrase(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(3)
    phrase, rows = " ".join(rng.choices(WORDS, k=14)), []
    for i in range(150):
        rest = rng.choices(WORDS, k=6)
        rows.append((2 * i, f"{phrase} {' '.join(rest)}."))
        if i < 50:
            rows.append((2 * i + 1, f"{phrase} {' '.join([*rest[:-1], 'changed'])}."))
    clusters = {}
    for r in repeated_passages(spark.createDataFrame(rows, SCHEMA), min_words=5).collect():
        clusters.setdefault(r.cluster, set()).add(r.doc_id)
    assert all(len(c) == 2 and min(c) // 2 == max(c) // 2 < 50 for c in clusters.values())
    assert len(clusters) >= 0.95 * 50


def test_a_text_longer_than_a_block_without_line_breaks(spark, monkeypatch):
    rng = random.Random(7)
    passage = " ".join(rng.choices(WORDS, k=60))
    long = " ".join(rng.choices(WORDS, k=400_000))
    rows = [(1, f"{long} {passage} {' '.join(rng.choices(WORDS, k=50))}"), (2, passage)]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert rows[0][1][found[1].begin : found[1].end] == passage == rows[1][1][found[2].begin : found[2].end]


def test_many_passages_take_the_same_way_as_few(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for i in range(80):
        passage = " ".join(rng.choices(WORDS, k=40))
        rows += [(2 * i + k, f"{' '.join(rng.choices(WORDS, k=30))} {passage} {' '.join(rng.choices(WORDS, k=30))}") for k in (0, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    few = repeated_passages(docs).collect()
    monkeypatch.setattr(passages, "MAX_BROADCAST_ENDS", 0)
    assert few and sorted(repeated_passages(docs).collect()) == sorted(few)


def test_only_paragraphs_that_may_repeat_are_kept(spark):
    rng = random.Random(9)
    texts = pa.array(["\n" + ". ".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(40)) for _ in range(50)])
    contents = np.concatenate([p.content for p in passages.Splitter().split(texts)])
    some = spark.createDataFrame([(int(c),) for c in contents[::100].view(np.int64)], "content long")
    bits, none = HashBits(some), HashBits(some.limit(0))
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(range(50)), texts], names=["id", "row", "text"])
    kept = pa.Table.from_batches(passages._places(iter([batch]), bits, none))
    assert set(contents[::100].view(np.int64)) <= set(kept["content"].to_pylist())
    assert kept.num_rows < len(contents) / 5
    assert kept["shingles"].null_count == kept.num_rows
