"""A Merkle manifest of a dataset: one digest for all rows, with a proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree. A parent is the SHA-256 of its eight or fewer children. While it
is computed, the state of the hash is copied before each child; to replace a
child, the copy is resumed with the new digest and the siblings to its right,
so that nothing to its left is hashed again.

Trees are cut into subtrees of at most 4,096 leaves. Spark groups the nodes by
subtree, so no task holds more than one of them however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import cut_lineage

FANOUT = 8
#: Levels that one task computes at once.
DEPTH = 4
SUBTREE = FANOUT**DEPTH


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values one after the other: ``-`` for null, else UTF-8 byte count, ``:`` and text."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the row's number within ``tree`` from 0, and ``levels``, the height of that tree.

    ``order`` must tell all rows of a tree apart. Rows are sorted across
    partitions and numbered within each; sums of the partitions' counts give
    each its first number.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id())
    stored = cut_lineage(ranged)
    counts = stored.groupBy("tree", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy("tree"))
    height = sum(((total > FANOUT**k).cast("int") for k in range(21)), F.lit(0))
    firsts = counts.select("tree", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"), height.alias("levels"))
    within = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order)) - 1
    placed = stored.withColumn("_within", within).join(firsts, ["tree", "_part"])
    return placed.withColumn("place", F.col("_first") + F.col("_within")).drop("_part", "_first", "_within")


def _climb(digests: list[bytes], levels: int) -> tuple[list[list[bytes]], list[list]]:
    """The nodes of every level of a subtree, and for each node the parent's hash state before its slot."""
    nodes, states = [digests], []
    for _ in range(levels):
        before, parents = [], []
        for start in range(0, len(nodes[-1]), FANOUT):
            state = sha256()
            for child in nodes[-1][start : start + FANOUT]:
                before.append(state.copy())
                state.update(child)
            parents.append(state.hexdigest().encode())
        states.append(before)
        nodes.append(parents)
    return nodes, states


def _siblings(level: list[bytes], place: int) -> tuple[bytes, bytes]:
    """The digests left and right of a node under its parent."""
    start = place - place % FANOUT
    return b"".join(level[start:place]), b"".join(level[place + 1 : start + FANOUT])


def _resume(digest: bytes, path: list[tuple]) -> str:
    """The root after the lowest node of ``path`` (states before the slot, and siblings to the right) becomes ``digest``."""
    for before, right in path:
        state = before.copy()
        state.update(digest)
        state.update(right)
        digest = state.hexdigest().encode()
    return digest.decode()


def _subtree(table: pa.Table) -> tuple[dict[str, list], list[list[bytes]], list[list]]:
    """The columns of a subtree's lowest nodes in order, with its nodes and hash states."""
    rows = table.sort_by("place").to_pydict()
    levels = min(rows["levels"][0], DEPTH)
    return rows, *_climb([d.encode() for d in rows["digest"]], levels)


def _top(table: pa.Table) -> pa.Table:
    """The root of one subtree, as a node of the layer above."""
    rows, nodes, _ = _subtree(table)
    levels = pa.array([max(rows["levels"][0] - DEPTH, 0)], pa.int32())
    return pa.table(
        {"tree": rows["tree"][:1], "place": [rows["place"][0] // SUBTREE], "levels": levels, "digest": [nodes[-1][0].decode()]}
    )


def _lower_paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """Every node of a subtree with its siblings up to the root: those in the subtree, then those above it."""
    rows, nodes, _ = _subtree(table)
    upper = above.to_pylist()[0]
    left, right = [], []
    for i in range(len(rows["place"])):
        pairs = [_siblings(level, i // FANOUT**k) for k, level in enumerate(nodes[:-1])]
        left.append([a.decode() for a, _ in pairs] + upper["left"])
        right.append([b.decode() for _, b in pairs] + upper["right"])
    strings = pa.list_(pa.string())
    same = {name: [upper[name]] * len(left) for name in ("subroot", "root")}
    return pa.table(
        {"tree": rows["tree"], "place": rows["place"], "left": pa.array(left, strings), "right": pa.array(right, strings), **same}
    )


def _sealed(table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and refolded root of every leaf of a subtree."""
    rows, nodes, states = _subtree(table)
    upper = above.to_pylist()[0]
    higher = [(sha256(a.encode()), b.encode()) for a, b in zip(upper["left"], upper["right"])]
    higher_proof = "".join(a + b for a, b in zip(upper["left"], upper["right"])).encode()
    proofs, folded = [], []
    for i, replacement in enumerate(rows["replacement"]):
        proof, path = sha256(), []
        for k, before in enumerate(states):
            place = i // FANOUT**k
            left, right = _siblings(nodes[k], place)
            proof.update(left + right)
            path.append((before[place], right))
        proof.update(higher_proof)
        proofs.append(proof.hexdigest())
        folded.append(_resume(replacement.encode(), path + higher))
    ids = table.sort_by("place")["id"]
    same = {name: [upper[name]] * len(proofs) for name in ("subroot", "root")}
    return pa.table({"id": ids, "leaf": rows["digest"], **same, "proof_sha256": proofs, "folded_root": folded})


_NODE = "tree string, place long, levels int, digest string"
_PATH = "tree string, place long, left array<string>, right array<string>, subroot string, root string"


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the bottom of each layer of subtrees, up to one node per tree."""
    layers = [leaves]
    while not layers[-1].where("levels > 0").isEmpty():
        nodes = layers[-1].select("tree", "place", "levels", "digest")
        layers.append(cut_lineage(nodes.groupBy("tree", F.expr(f"place div {SUBTREE}")).applyInArrow(_top, _NODE)))
    return layers


def _meet(nodes: DataFrame, above: DataFrame, work, schema: str) -> DataFrame:
    """Applies ``work`` to each subtree together with the path above its root."""
    subtree = F.expr(f"place div {SUBTREE}")
    return nodes.groupBy("tree", subtree).cogroup(above.groupBy("tree", "place")).applyInArrow(work, schema)


def seal_rows(
    docs: DataFrame,
    leaf: Column,
    replacement: Column | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs`` with its place in the manifest proven.

    ``leaf`` is the digest of a row (see ``leaf_digest``) and ``replacement``
    the digest to test in its place, the same if not given. Leaves of a group
    ascend by id_col, groups by the bytes of their name. Returns id_col,
    ``leaf``, ``subroot`` (root of the group), ``root``, ``proof_sha256`` (digest
    of the row's siblings on every level, upwards), ``folded_root`` (the root
    with the replacement) and ``verified`` (whether that is the root).

    A null group is a group of its own and comes first, as do null ids. Rows
    with equal ids are ordered by their digests; wholly equal rows take places
    next to each other. One row alone is its own root, with the digest of
    nothing as its proof. An empty table gives no rows, and columns that
    ``leaf`` and ``replacement`` don't name are not read.
    """
    group = F.col(group_col).cast("string")
    leaves = docs.select(
        # A letter before the name keeps the order of bytes and tells an empty name from null.
        F.coalesce(F.concat(F.lit("g"), group), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf.alias("digest"),
        (leaf if replacement is None else replacement).alias("replacement"),
        F.monotonically_increasing_id().alias("row"),
    )
    id_type = leaves.schema["id"].dataType.simpleString()
    placed = cut_lineage(_place(leaves, ["id", "digest", "row"]))
    layers = _layers(placed)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = _layers(cut_lineage(_place(subroots, ["name"])))

    none = F.array().cast("array<string>")
    above = groups[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(groups[:-1]):
        above = _meet(nodes.select("tree", "place", "levels", "digest"), above, _lower_paths, _PATH)
    named = groups[0].select("place", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    above = above.drop("tree", "subroot").join(named, "place").withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(layers[1:-1]):
        above = _meet(nodes, above, _lower_paths, _PATH)
    sealed = _meet(
        placed.select("tree", "place", "levels", "digest", "replacement", "id"), above, _sealed,
        f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return sealed.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)
