"""The manifest against one computed plainly, for trees of many shapes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pluvio.llm import manifest
from pluvio.llm.manifest import leaf_digest, seal_rows

SCHEMA = "doc_id long, lang string, text string, `text.old` string, root int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], place: int, replacement: str) -> tuple[str, str, str]:
    """Root, siblings on the way up, and the root with one node replaced."""
    siblings = ""
    while len(nodes) > 1:
        start = place - place % 8
        run = nodes[start : start + 8]
        siblings += "".join(run[: place - start] + run[place - start + 1 :])
        run[place - start] = replacement
        replacement = digest("".join(run))
        nodes, place = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], place // 8
    return nodes[0], siblings, replacement


def expected(rows: list[tuple]) -> set[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {name: [digest("".join(map(framed, r[:3]))) for r in groups[name]] for name in names}
    subroots = [climb(leaves[name], 0, "")[0] for name in names]
    out = set()
    for at, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            changed = digest("".join(map(framed, (row[0], row[1], row[2] and row[2].lower()))))
            subroot, lower, folded = climb(leaves[name], place, changed)
            root, upper, folded = climb(subroots, at, folded)
            out.add((row[0], leaves[name][place], subroot, root, digest(lower + upper), folded, folded == root))
    return out


@pytest.mark.parametrize("depth", [1, 4])
def test_equals_plain_tree(spark, monkeypatch, depth):
    # Shallow subtrees make several layers of a small table.
    monkeypatch.setattr(manifest, "DEPTH", depth)
    monkeypatch.setattr(manifest, "SUBTREE", 8**depth)
    texts = ["Abc", "abc", "", None, "Ünicode ßt", "x" * 70_000]
    sizes = {"en": 75, None: 9, "": 8, "zz": 1, "é": 2} | {f"l{i}": 1 for i in range(6)}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [((i * 37) % 1009, lang, texts[i % len(texts)], None, i) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    columns = [F.col("doc_id"), F.col("lang")]
    sealed = seal_rows(docs, leaf_digest(*columns, F.col("text")), leaf_digest(*columns, F.lower("text")))
    assert {tuple(r) for r in sealed.collect()} == expected(rows)


def test_odd_tables(spark):
    leaf = leaf_digest(F.col("doc_id"), F.col("text"))
    assert seal_rows(spark.createDataFrame([], SCHEMA), leaf).collect() == []
    one = seal_rows(spark.createDataFrame([(None, None, None, None, 1)], SCHEMA), leaf).collect()
    assert [(r.doc_id, r.leaf, r.root, r.proof_sha256, r.verified) for r in one] == [(None, digest("--"), digest("--"), digest(""), True)]
    repeated = seal_rows(spark.createDataFrame([(1, "en", "a", None, 1)] * 20, SCHEMA), leaf).collect()
    assert len(repeated) == 20 and len({r.root for r in repeated}) == 1 and all(r.verified for r in repeated)
