"""Benchmark items made of numbers, and tables of numbers in documents."""

from __future__ import annotations

import random

from pluvio.llm.decontamination import find_leaks

SUM = "Add 12 7 3 4 2 9 1 6 5 8 11 10"
STORY = "Anna has 12 apples and gives 5 of them to her friend before lunch today"


def test_number_tables_are_no_leaks(spark):
    rng = random.Random(1)
    table = "Rain in mm: " + " ".join(str(rng.randint(0, 40)) for _ in range(3000))
    names = " ".join(rng.choice(["Anna", "Bert", "Carl", "Dora"]) for _ in range(500))
    docs = [(1, table), (2, f"the sheet says {SUM} and more"), (3, "so " + STORY.replace("12", "30").replace("Anna", "Dora")), (4, names), (5, None)]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, SUM), (2, STORY), (3, None)], "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (3, 2)]
