"""Near-duplicate texts by SimHash fingerprints, compared around the anchors of a covering code.

Every 64-bit fingerprint lies within the covering radius of some codeword (an
anchor). Two fingerprints at most t bits apart have a point between them that
is within ceil(t / 2) bits of both, so both lie within the covering radius plus
ceil(t / 2) bits of that point's anchor. Each fingerprint is therefore
replicated to all anchors that near, and only fingerprints that share an anchor
are compared. No pair within t bits is missed.

The code is a direct sum of perfect codes on 61 of the 64 bits: two binary
Golay codes and a Hamming code, with 2**35 anchors. For t = 2 a fingerprint
goes to about 16 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.groups import join_groups, only_rows, without_rows
from pluvio.llm.text import filled
from pluvio.operators.spatial import connected_components
from pluvio.session import cut_lineage

SEED = 42
#: Shingles hashed at a time, which bounds the memory for one long text.
SHINGLE_BLOCK = 1 << 16
#: Perfect cyclic codes by length, generator polynomial and covering radius.
BLOCKS = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1))
#: Above this many fingerprints, an anchor's group is compared through shared neighbours instead of pairs.
PAIRWISE = 64


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the shingles of ``width`` words: a bit is 1 if set in over half of their hashes; 0 without words."""
    raw = np.frombuffer(text.lower(), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    plain = np.where(blank, 32, raw).astype(np.uint8)[keep].tobytes().strip(b" ")
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(plain)]))
    n = max(1, len(starts) - width + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLE_BLOCK):
        spans = zip(starts[i : i + SHINGLE_BLOCK].tolist(), ends[i : i + SHINGLE_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", width: int = 3, name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of each text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes(), width) for t in texts], pa.int64())

    return docs.withColumn(name, of_texts(filled(text_col)))


def _remainders(values: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of polynomials over GF(2), given as bits of ``values``."""
    out, degree = values.copy(), generator.bit_length() - 1
    for i in range(length - 1, degree - 1, -1):
        out ^= np.where((out >> i) & 1, generator << (i - degree), 0)
    return out


def _errors(length: int, generator: int, radius: int, slack: int) -> list[np.ndarray]:
    """For each extra distance 0 to ``slack``, per remainder the differences that lead to a codeword, padded with -1.

    Extra distance 0 holds those of weight up to ``radius``, extra distance e those of weight radius + e.
    """
    tables = []
    for extra in range(slack + 1):
        weights = range(radius + 1) if extra == 0 else [radius + extra]
        masks = np.array([sum(1 << i for i in bits) for w in weights for bits in combinations(range(length), w)], np.int64)
        found = _remainders(masks, length, generator)
        order = np.argsort(found, kind="stable")
        found, masks = found[order], masks[order]
        place = np.arange(len(found)) - np.searchsorted(found, found)
        table = np.full((1 << (generator.bit_length() - 1), place.max() + 1), -1, np.int64)
        table[found, place] = masks
        tables.append(table)
    return tables


def code_tables(max_distance: int) -> list[list[np.ndarray]]:
    """The tables of differences of each block for fingerprints up to ``max_distance`` bits apart."""
    return [_errors(*block, slack=(max_distance + 1) // 2) for block in BLOCKS]


def anchors(fingerprints: np.ndarray, tables: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``fingerprints``, anchor) for every anchor to which a fingerprint is replicated."""
    slack = len(tables[0]) - 1
    choices, shift = [], 0
    for (length, generator, _), differences in zip(BLOCKS, tables):
        part = (fingerprints >> shift) & ((1 << length) - 1)
        rest = _remainders(part, length, generator)
        choices.append([(np.where(t[rest] < 0, -1, part[:, None] ^ t[rest]), shift) for t in differences])
        shift += length
    rows, found = [], []
    for extras in product(range(slack + 1), repeat=len(BLOCKS)):
        if sum(extras) > slack:
            continue
        place, anchor = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64)
        for block, extra in zip(choices, extras):
            words, shift = block[extra]
            options = words[place]
            row, column = np.nonzero(options >= 0)
            place, anchor = place[row], anchor[row] | (options[row, column] << shift)
        rows.append(place)
        found.append(anchor)
    return np.concatenate(rows), np.concatenate(found)


def _close_pairs(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values under equal keys at most ``max_distance`` bits apart; ``keys`` is sorted."""
    left, right = [], []
    for step in range(1, len(keys)):
        i = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(i):
            break
        i = i[np.bitwise_count(values[i] ^ values[i + step]) <= max_distance]
        left.append(values[i])
        right.append(values[i + step])
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def _neighbour_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as all pairs within ``max_distance`` bits, at most one per value and neighbour.

    Values with a common neighbour within floor(t / 2) bits are within t bits of
    each other and are linked to the first of them. An odd t needs the pairs
    whose neighbourhoods touch: each value is also looked up one bit further.
    """
    bits = np.concatenate(([0], np.uint64(1) << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    near = np.zeros(1, np.uint64)
    for _ in range(max_distance // 2):
        near = np.unique(near[:, None] ^ bits[None, :])
    far = np.unique(near[:, None] ^ bits[None, :]) if max_distance % 2 else near[:0]
    links = []
    own = values.view(np.uint64)
    spots, owner = (own[None, :] ^ near[:, None]).ravel(), np.tile(np.arange(len(own)), len(near))
    order = np.argsort(spots, kind="stable")
    spots, owner = spots[order], owner[order]
    heads = owner[np.searchsorted(spots, spots)]
    links.append((heads, owner))
    for mask in far:
        at = np.minimum(np.searchsorted(spots, own ^ mask), len(spots) - 1)
        hit = np.flatnonzero(spots[at] == own ^ mask)
        links.append((owner[at[hit]], hit))
    pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*links)], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return values[pairs[:, 0]], values[pairs[:, 1]]


def _compare(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of equal anchors, from rows sorted by anchor; a group may span batches."""
    held_keys, held_values = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        length = np.diff(np.append(first, len(keys)))
        few = np.repeat((length > 1) & (length <= PAIRWISE), length)
        found = [_close_pairs(keys[few], values[few], max_distance)]
        found += [_neighbour_links(values[s : s + n], max_distance) for s, n in zip(first, length) if n > PAIRWISE]
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
        values = np.concatenate((held_values, batch.column(1).to_numpy()))
        cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        held_keys, held_values = keys[cut:], values[cut:]
        yield links(keys[:cut], values[:cut])
    yield links(held_keys, held_values)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within ``max_distance`` bits of each other."""
    tables = code_tables(max_distance)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 4096):
                part = values[i : i + 4096]
                rows, found = anchors(part, tables)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], names=["anchor", "value"])

    spread = fingerprints.mapInArrow(replicate, "anchor long, value long")
    grouped = spread.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(lambda batches: _compare(batches, max_distance), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Returns id_col, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` for every row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component`` is the smallest fingerprint (a signed number) and
    ``component_id`` the smallest id that links lead to. Texts
    without words (null and empty ones too) have fingerprint 0 and link like
    any other. Null ids are never the smallest; a component of null ids only
    has a null ``component_id``. Rows may repeat; an empty table gives no rows;
    other columns of ``docs`` are not read.
    """
    text_hash = F.xxhash64(filled(text_col)).alias("text_hash")
    own = with_fingerprint(docs.select(F.col(id_col).alias("_id"), text_hash, F.col(text_col).alias("_text")), "_text", width)
    rows = cut_lineage(own.drop("_text"))
    total = rows.count()
    classes = cut_lineage(rows.groupBy("fingerprint").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")))
    links = cut_lineage(link_fingerprints(classes.select("fingerprint"), max_distance))
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    linked = connected_components(ends, links, []).withColumnRenamed("node", "fingerprint").join(classes, "fingerprint")
    lowest = linked.groupBy("label").agg(F.min("_first").alias("_lowest"))
    joined = linked.join(lowest, "label").select("fingerprint", "label", "_lowest")
    groups = classes.join(joined, "fingerprint", "left").select(
        "fingerprint", "_n", F.coalesce("label", "fingerprint").alias("component"), F.coalesce("_lowest", "_first").alias("component_id")
    )
    return join_groups(rows, groups, "fingerprint", "_n", total).select(
        F.col("_id").alias(id_col), "text_hash", "fingerprint", "component", "component_id"
    )


def one_of_each(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` left when each component in ``found`` keeps its row with the smallest id only.

    Null ids rank first, ties are settled by a hash of the text, and of rows
    equal in id and text one stays.
    """
    found = cut_lineage(found.select(F.col(id_col).alias("_id"), "text_hash", "component"))
    spot = F.struct("_id", "text_hash")
    groups = found.groupBy("component").agg(F.min(spot).alias("_stays"), F.count("*").alias("_n")).where("_n > 1")
    members = join_groups(found, groups, "component", "_n", found.count())
    same = F.col("_id").eqNullSafe(F.col("_stays._id")) & (F.col("text_hash") == F.col("_stays.text_hash"))
    left = without_rows(docs, members.where(~same).withColumnRenamed("_id", id_col), id_col, text_col)
    again = members.where(same).groupBy("_id", "text_hash").count().where("count > 1").withColumnRenamed("_id", id_col)
    again = cut_lineage(again)
    if again.isEmpty():
        return left
    return without_rows(left, again, id_col, text_col).unionByName(
        only_rows(left, again, id_col, text_col).dropDuplicates([id_col, text_col])
    )
