"""Passages that repeat across documents, found by MinHash over paragraphs.

A paragraph here is a sentence of at least ``WIDTH`` words with the shorter
sentences before it. Sentences of over ``LONG`` words are cut at words that their
neighbours choose, so a passage pasted into the middle of a sentence still has
the same paragraphs inside. Paragraphs whose MinHash keys collide in some band form
a block, in which all are compared by the exact Jaccard similarity of their
five-word shingles; blocks crowded by a stock phrase are split by their members'
rarest shingles first, which loses no similar pair. Connected components make
clusters. In every cluster the first occurrence stays; the other ones can be
removed. At either end a passage is then followed word by word, as far as another
copy goes on in the same way.

Copies of a paragraph share one content hash, so a passage with thousands of
copies is one node of the graph, and its copies collapse before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.buffers import BLOCK, text_bytes
from pluvio.llm.groups import join_groups
from pluvio.llm.hash_bits import HashBits
from pluvio.llm.text import filled
from pluvio.operators.spatial import connected_components
from pluvio.session import cut_lineage

WIDTH = 5
#: Ends of passages are broadcast up to this many (about 100 bytes each), else joined by shuffle.
MAX_BROADCAST_ENDS = 1_000_000
#: Longer sentences are cut; the ends of a passage are followed this far, so through any uncut sentence.
LONG = 20
#: Fewer words than this in common beyond the end of a passage are left alone.
LEAST_REACH = 3
#: So many words may differ between two parts of one passage.
GAP = 2
#: Blocks of more contents than this are split by shingles.
CROWD = 1000

_WORD = np.zeros(256, np.uint64)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_WORD[65:91] = np.arange(97, 123)
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def tuned_bands(similarity: float, recall: float) -> int:
    """The fewest one-row bands that bring pairs of this similarity together with at least this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity) - 1e-9)) if similarity < 1 else 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _min_hashes(shingles: np.ndarray, first: np.ndarray, band: int) -> np.ndarray:
    """One MinHash for each of the sets that start at ``first``."""
    seed = _mixed(np.array([band + 1], np.uint64) * _ODD)
    return _mixed(np.minimum.reduceat(_mixed(shingles ^ seed), first) ^ seed)


@dataclass
class Paragraphs:
    """Paragraphs of one block of texts: text, place in it (characters, then first word), words, content hash, and their shingles.

    ``before`` and ``after`` hold the words around those that are ``wanted``, given by their places among the others.
    """

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    word: np.ndarray
    words: np.ndarray
    content: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    wanted: np.ndarray | None = None
    before: pa.Array | None = None
    after: pa.Array | None = None

    def min_hashes(self, band: int) -> np.ndarray:
        return _min_hashes(self.shingles, self.first, band)


def _chosen_ends(word: np.ndarray, last: np.ndarray) -> np.ndarray:
    """``last``, the last words of sentences, with more ends inside long sentences.

    These are the words whose hash, taken with the word before, is the lowest
    among ``WIDTH`` - 1 neighbours on either side. They depend on nothing else,
    and the pieces have at least ``WIDTH`` words.
    """
    begin = np.concatenate(([0], last[:-1] + 1))
    if not (last - begin >= LONG).any():
        return last
    value = _mixed(word + np.concatenate(([np.uint64(0)], word[:-1])) * _ODD)
    lowest = np.ones(len(value), bool)
    for step in range(1, WIDTH):
        lowest[step:] &= value[step:] < value[:-step]
        lowest[:-step] &= value[:-step] <= value[step:]
    cut = np.flatnonzero(lowest)
    at = np.searchsorted(last, cut)
    inside = (last[at] - begin[at] >= LONG) & (cut - begin[at] >= WIDTH - 1) & (last[at] - cut >= WIDTH)
    return np.union1d(last, cut[inside])


def _surroundings(word: np.ndarray, owner: np.ndarray, nearest: np.ndarray, own: np.ndarray, step: int, places: np.ndarray, origin: np.ndarray) -> pa.Array:
    """For each paragraph up to ``LONG`` words before (``step`` -1) or after it: a hash of all words up to there, and the place reached."""
    at = nearest[:, None] + step * np.arange(LONG)
    known = (at >= 0) & (at < len(word))
    at = np.clip(at, 0, len(word) - 1)
    known &= owner[at] == own[:, None]
    hashes, rolled = np.empty(at.shape, np.int32), np.zeros(len(at), np.uint64)
    for k in range(LONG):
        rolled = _mixed(rolled * _ODD + word[at[:, k]])
        hashes[:, k] = (rolled >> np.uint64(32)).astype(np.uint32).view(np.int32)
    offsets = pa.array(np.concatenate(([0], np.cumsum(known.sum(axis=1)))).astype(np.int32))
    reached = (places[at] - origin[:, None])[known].astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (hashes[known], reached)]
    return pa.StructArray.from_arrays(lists, ["hashes", "reached"])


class Splitter:
    """Cuts texts into paragraphs; holds the powers that make word hashes independent of their place."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, _ODD))), dtype=np.uint64)
            self.inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, _INVERSE))), dtype=np.uint64)

    def split(self, texts: pa.Array, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Paragraphs]:
        """Paragraphs of texts that start with a line break each, with the words around those whose content hashes are ``wanted``.

        Texts above ``BLOCK`` bytes are cut near its multiples: at a line break, else at the end of a sentence, else between words.
        """
        data, starts = text_bytes(texts)
        ends = np.append(starts[1:], len(data))
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
            begin, end, chars, words = int(starts[i]), int(ends[j - 1]), 0, 0
            while begin < end:
                stop = end
                if end - begin > 2 * BLOCK:
                    window = data[begin + BLOCK : begin + 2 * BLOCK]
                    marks = (np.flatnonzero(found) for found in (window == 10, _STOP[window], _WORD[window] == 0))
                    stop = begin + BLOCK + next((int(m[0]) for m in marks if len(m)), BLOCK)
                found = self._paragraphs(data[begin:stop], np.arange(i, j), np.maximum(starts[i:j] - begin, 0), chars, words, wanted)
                if found is not None:
                    yield found
                if stop < end:
                    chars += int(np.count_nonzero((data[begin:stop] & 0xC0) != 0x80))
                    inside = _WORD[data[begin:stop]] > 0
                    words += int(inside[0]) + int(np.count_nonzero(inside[1:] & ~inside[:-1]))
                begin = stop
            i = j

    def _paragraphs(
        self, part: np.ndarray, texts: np.ndarray, starts: np.ndarray, chars: int, before: int, wanted: Callable[[np.ndarray], np.ndarray] | None
    ) -> Paragraphs | None:
        self._grow(len(part))
        codes = _WORD[part]
        edges = np.diff(np.concatenate(([False], codes > 0, [False])).astype(np.int8))
        first, after = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(first) < WIDTH:
            return None
        sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * self.powers[: len(part)], dtype=np.uint64)))
        word = _mixed((sums[after] - sums[first]) * self.inverses[first])
        owner = np.searchsorted(starts, first, side="right") - 1
        stops = np.concatenate(([0], np.cumsum(_STOP[part])))
        closes = np.append(stops[first[1:]] > stops[after[:-1]], True)
        changes = np.append(owner[1:] != owner[:-1], True)
        # Sentences, and the paragraphs that end with the long ones of them or with the text.
        last = _chosen_ends(word, np.flatnonzero(closes | changes))
        length = np.diff(np.concatenate(([-1], last)))
        last = last[(length >= WIDTH) | changes[last]]
        begin = np.concatenate(([0], last[:-1] + 1))
        words = last + 1 - begin
        keep = words >= WIDTH
        begin, last, words = begin[keep], last[keep], words[keep]
        if not len(begin):
            return None
        rolled = np.zeros(len(word) - WIDTH + 1, np.uint64)
        for k in range(WIDTH):
            rolled = rolled * _ODD + word[k : len(word) - WIDTH + 1 + k]
        count = words - WIDTH + 1
        heads = np.concatenate(([0], np.cumsum(count)[:-1]))
        at = np.arange(count.sum()) + np.repeat(begin - heads, count)
        shingles = _mixed(rolled[at])
        content = _mixed(np.add.reduceat(_mixed(shingles), heads) + words.astype(np.uint64))
        letters = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        # Places count characters from 0 after the line break that starts each text.
        origin = letters[starts[owner[begin]]] + 1 - (chars if len(texts) == 1 else 0)
        own = owner[begin]
        number = begin - np.searchsorted(first, starts)[own] + (before if len(texts) == 1 else 0)
        found = Paragraphs(
            texts[own], letters[first[begin]] - origin, letters[after[last]] - origin, number, words, content, shingles, heads
        )
        if wanted:
            found.wanted = at = np.flatnonzero(wanted(content))
            found.before = _surroundings(word, owner, begin[at] - 1, own[at], -1, letters[first], origin[at])
            found.after = _surroundings(word, owner, last[at] + 1, own[at], 1, letters[after], origin[at])
        return found


def _band_rows(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    """key, content, texts: for each band the distinct contents of a batch, with 2 texts if two or more have it."""
    splitter = Splitter()
    for batch in batches:
        found = list(splitter.split(batch.column(0)))
        if not found:
            continue
        content = np.concatenate([p.content for p in found])
        text = np.concatenate([p.text for p in found])
        order = np.lexsort((text, content))
        content, text = content[order], text[order]
        first = np.flatnonzero(np.concatenate(([True], content[1:] != content[:-1])))
        last = np.append(first[1:], len(content)) - 1
        texts = 1 + (text[first] != text[last]).astype(np.int64)
        for band in range(bands):
            keys = np.concatenate([p.min_hashes(band) for p in found])[order][first] + np.uint64(band)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(content[first].view(np.int64)), pa.array(texts)], names=["key", "content", "texts"]
            )


def _band_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and content: every content that shares its key with others, and with a null key each that repeats."""
    last_key = head = previous = None
    for batch in batches:
        key, content, texts = (c.to_numpy() for c in batch.columns)
        if not len(key):
            continue
        first = np.concatenate(([last_key is None or key[0] != last_key], key[1:] != key[:-1]))
        heads = np.concatenate(([content[0] if head is None else head], content[first]))[np.cumsum(first)]
        before = np.concatenate(([content[0] if previous is None else previous], content[:-1]))
        again = (~first & (before == content)) | (texts > 1)
        other = ~first & (before != content)
        second = other & (before == heads)
        repeats = np.unique(content[again])
        keys = pa.concat_arrays([pa.array(key[other]), pa.array(key[second]), pa.nulls(len(repeats), pa.int64())])
        yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate((content[other], heads[second], repeats)))], names=["key", "content"])
        last_key, head, previous = key[-1], heads[-1], content[-1]


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a column of sets, and where each set starts; no set is empty."""
    return column.flatten().to_numpy().view(np.uint64), column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()


def _split_crowds(crowds: DataFrame, similarity: float) -> DataFrame:
    """The members of crowded blocks, once for each of their rarest shingles, under keys that also hold this shingle.

    In any one order of all shingles, two sets of n and m shingles that are
    similar enough share one of the first n - ceil(similarity * n) + 1 of the
    one and as many of the other. Shingles that are frequent in the block come last.
    """
    single = crowds.select("key", "content", F.explode("shingles").alias("shingle"))
    frequent = single.groupBy("key", "shingle").agg(F.count("*").alias("_n")).where(F.col("_n") > CROWD // 10)
    spot = F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), "shingle")
    sets = single.join(frequent, ["key", "shingle"], "left").groupBy("key", "content").agg(F.array_sort(F.collect_list(spot)).alias("_order"))
    size = F.size("_order")
    chosen = F.slice("_order.shingle", F.lit(1), size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    parts = sets.select("key", "content", F.col("_order.shingle").alias("shingles"), F.explode(chosen).alias("_rare"))
    return parts.select(F.xxhash64("key", "_rare").alias("key"), "content", "shingles")


def similar_links(shingles: np.ndarray, first: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which any chain of similar pairs connects.

    Each set in turn is compared with all that are left. Those similar to it are
    settled with it: by the triangle inequality of the Jaccard distance, only sets
    within twice the allowed distance can be similar to them, and these are compared with them.
    """
    sizes = np.diff(np.append(first, len(shingles)))
    codes = np.unique(shingles, return_inverse=True)[1]
    marked = np.zeros(len(codes), bool)
    links, left = [], np.ones(len(first), bool)

    def likeness(i: int) -> np.ndarray:
        mine = codes[first[i] : first[i] + sizes[i]]
        marked[mine] = True
        shared = np.add.reduceat(marked[codes], first, dtype=np.int64)
        marked[mine] = False
        return shared / (sizes + sizes[i] - shared)

    for i in range(len(first)):
        if not left[i]:
            continue
        alike = likeness(i)
        near = left & (alike >= similarity)
        links += [(i, int(j)) for j in np.flatnonzero(near) if j != i]
        left &= ~near
        if near.sum() > 1:
            for j in np.flatnonzero(left & (alike >= 2 * similarity - 1 - 1e-9)):
                found = np.flatnonzero(near & (likeness(j) >= similarity))
                links += [(int(found[0]), int(j))] if len(found) else []
    return links


def _block_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between similar contents of the same block, from rows sorted by key."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        key, content = rows["key"].to_numpy(), rows["content"].to_numpy()
        shingles, first = _sets(rows["shingles"].chunk(0))
        ends = np.append(first[1:], len(shingles))
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        pairs = [
            (i + a, i + b)
            for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(key)])
            if j > i + 1
            for a, b in similar_links(shingles[first[i] : ends[j - 1]], first[i:j] - first[i], similarity)
        ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(content[a]), pa.array(content[b])], names=["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        start = int(np.searchsorted(key, key[-1]))
        if start or (waiting and waiting[-1].column(0)[-1].as_py() != key[0]):
            yield linked(pa.Table.from_batches([*waiting, batch.slice(0, start)]) if start else pa.Table.from_batches(waiting))
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield linked(pa.Table.from_batches(waiting))


def _places(batches: Iterator[pa.RecordBatch], wanted: HashBits, linked: HashBits) -> Iterator[pa.RecordBatch]:
    """row, number, begin, end, word, words and content of the ``wanted`` paragraphs, the words around them, and the shingles of ``linked`` ones."""
    splitter = Splitter()
    for batch in batches:
        ids, rows = batch.column(0), batch.column(1)
        number, current = 0, -1
        for p in splitter.split(batch.column(2), wanted.among):
            fresh = np.concatenate(([p.text[0] != current], p.text[1:] != p.text[:-1]))
            start = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
            numbers = np.arange(len(fresh)) - start + np.where(p.text == current, number, 0)
            number, current = int(numbers[-1]) + 1, int(p.text[-1])
            at = p.wanted
            if not len(at):
                continue
            offsets = pa.array(np.append(p.first, len(p.shingles)).astype(np.int32))
            sets = pa.ListArray.from_arrays(offsets, pa.array(p.shingles.view(np.int64)))
            sets = pc.take(sets, pa.array(at, mask=~linked.among(p.content[at])))
            which, numeric = pa.array(p.text[at]), (numbers, p.begin, p.end, p.word, p.words, p.content.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pc.take(ids, which), pc.take(rows, which), *(pa.array(x[at]) for x in numeric), sets, p.before, p.after],
                names=["id", "row", "number", "begin", "end", "word", "words", "content", "shingles", "before", "after"],
            )


def _followed_ends(runs: DataFrame, places: DataFrame) -> DataFrame:
    """What each run of paragraphs has in common with other copies beyond its ends: spans with the columns of ``runs``.

    Among the surroundings of one cluster in order, the one that agrees longest
    with another stands next to it. Equal ones are counted before that, and only
    those that agree on the first ``LEAST_REACH`` words meet.
    """
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(f"{end}.number").alias("number"), F.col(f"{end}.cluster").alias("near"), F.col(f"{end}.removable").alias("loose"))
        for side, end in (("before", "_first"), ("after", "_last"))
    ]
    ends = runs.select("id", "row", "begin", "end", "word", "past", F.explode(F.array(*sides)).alias("_e")).select("*", "_e.*").drop("_e")
    ends, places = cut_lineage(ends), places.select("row", "number", "before", "after")
    if ends.count() <= MAX_BROADCAST_ENDS:
        ends = F.broadcast(ends)
    else:
        # Most paragraphs end no run; their surroundings are not shuffled.
        spot = F.xxhash64("row", "number")
        places = places.where(HashBits(ends.select(spot)).holds(spot))
    words = F.when(F.col("side") == "before", F.col("before")).otherwise(F.col("after"))
    around = places.join(ends, ["row", "number"]).withColumn("_w", words).drop("before", "after")
    # Read twice from the stored places; to store it as well would take more room than it saves time.
    around = around.select("*", "_w.*").drop("_w").where(F.size("hashes") >= LEAST_REACH)
    kinds = around.groupBy("near", "side", "hashes").agg(F.min("row").alias("_low"), F.max("row").alias("_high"))
    order = Window.partitionBy("near", "side", F.element_at("hashes", LEAST_REACH)).orderBy("hashes")

    def shared(other: Column) -> Column:
        return F.when(other.isNull(), 0).otherwise(F.size(F.filter(F.zip_with("hashes", other, lambda a, b: a == b), lambda same: same)))

    reach = F.when(F.col("_low") < F.col("_high"), F.size("hashes")).otherwise(F.greatest(shared(F.col("_before")), shared(F.col("_next"))))
    kinds = kinds.withColumns({"_before": F.lag("hashes").over(order), "_next": F.lead("hashes").over(order)}).withColumn("_n", reach)
    # A hash of the surroundings is enough to bring the result back to them.
    kind = F.xxhash64("hashes").alias("kind")
    kinds = kinds.where(F.col("_n") >= LEAST_REACH).select("near", "side", kind, "_n")
    found = around.withColumn("kind", kind).drop("hashes").join(kinds, ["near", "side", "kind"])
    at, left = F.get("reached", F.col("_n") - 1), F.col("side") == "before"
    return found.select(
        "id", "row",
        F.when(left, at).otherwise(F.col("end")).alias("begin"),
        F.when(left, F.col("begin")).otherwise(at).alias("end"),
        F.when(left, F.col("word") - F.col("_n")).otherwise(F.col("past")).alias("word"),
        F.when(left, F.col("word")).otherwise(F.col("past") + F.col("_n")).alias("past"),
        F.when(F.col("loose"), F.col("_n")).otherwise(0).cast("long").alias("removable_words"),
        F.col("near").alias("cluster"),
    )


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    recall: float = 0.95,
    min_words: int = 25,
) -> DataFrame:
    """One row per passage that also stands in another document, the copy that stays included.

    Returns id_col, ``begin`` and ``end`` (characters of the text, from 0, end
    excluded), ``n_words``, ``removable_words`` (words whose paragraph has an
    earlier copy; 0 where the passage stays whole) and ``cluster`` (of its first
    paragraph). A passage is a run of neighbouring repeated paragraphs, followed
    word by word at both ends, with at least ``min_words`` words in all, so shared
    short lines are left alone. Up to ``GAP`` words in a row may differ inside it.

    Null, empty and short texts have no passages; repetition within one
    document does not count; repeated rows are documents of their own; null ids
    sort first; an empty table gives no rows; other columns are not read.
    """
    bands = tuned_bands(similarity, recall)
    text = F.concat(F.lit("\n"), filled(text_col)).alias("text")
    keys = docs.select(text).mapInArrow(lambda b: _band_rows(b, bands), "key long, content long, texts long")
    sorted_keys = keys.repartition("key").sortWithinPartitions("key", "content")
    members = cut_lineage(sorted_keys.mapInArrow(_band_members, "key long, content long"))
    # A few other paragraphs come through as well; they have no second copy and fall out with their cluster of one.
    wanted, linked = HashBits(members.select("content")), HashBits(members.where("key is not null").select("content"))
    numbered = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text)
    around = "struct<hashes: array<int>, reached: array<int>>"
    schema = f"row long, number long, begin long, end long, word long, words long, content long, shingles array<long>, before {around}, after {around}"
    id_type = docs.schema[id_col].dataType.simpleString()
    places = cut_lineage(numbered.mapInArrow(lambda b: _places(b, wanted, linked), f"id {id_type}, {schema}"))

    sets = places.where("shingles is not null").groupBy("content").agg(F.array_distinct(F.first("shingles")).alias("shingles"))
    blocks = members.where("key is not null")
    crowded = cut_lineage(blocks.groupBy("key").agg(F.count("*").alias("_n")).where(F.col("_n") > CROWD).select("key"))
    filled_blocks = blocks.join(F.broadcast(crowded), "key", "left_anti").join(sets, "content").select("key", "content", "shingles")
    if not crowded.isEmpty():
        crowds = blocks.join(F.broadcast(crowded), "key").distinct().join(sets, "content").select("key", "content", "shingles")
        filled_blocks = filled_blocks.union(_split_crowds(crowds, similarity))
    by_key = filled_blocks.repartition("key").sortWithinPartitions("key", "content")
    alike = cut_lineage(by_key.mapInArrow(lambda b: _block_links(b, similarity), "a long, b long").distinct())
    nodes = alike.select(F.col("a").alias("node")).union(alike.select("b")).distinct()
    clusters = connected_components(nodes, alike, []).withColumnRenamed("node", "content")
    placed = places.drop("shingles", "before", "after").join(clusters, "content", "left").withColumn("cluster", F.coalesce("label", "content"))
    placed = cut_lineage(placed.drop("label", "content"))

    spot = F.struct("id", "row", "number")
    groups = placed.groupBy("cluster").agg(
        F.min(spot).alias("_stays"), F.count("*").alias("_n"), F.min("row").alias("_low"), F.max("row").alias("_high")
    )
    repeated = join_groups(placed, groups.where("_low < _high").drop("_low", "_high"), "cluster", "_n", placed.count())
    run = F.col("number") - F.row_number().over(Window.partitionBy("row").orderBy("number"))
    removable = (F.col("_stays.row") != F.col("row")) | (F.col("_stays.number") != F.col("number"))
    end = F.struct("number", "cluster", "removable")
    runs = repeated.withColumns({"_run": run, "removable": removable}).groupBy("row", "_run").agg(
        F.first("id").alias("id"),
        F.min("begin").alias("begin"),
        F.max("end").alias("end"),
        F.min("word").alias("word"),
        F.max(F.col("word") + F.col("words")).alias("past"),
        F.sum(F.when(F.col("removable"), F.col("words")).otherwise(0)).alias("removable_words"),
        F.min(end).alias("_first"),
        F.max(end).alias("_last"),
    )
    runs = cut_lineage(runs.drop("_run"))
    spans = runs.withColumn("cluster", F.col("_first.cluster")).drop("_first", "_last").unionByName(_followed_ends(runs, places))
    order = Window.partitionBy("row").orderBy("word", "past")
    fresh = F.col("word") > F.max("past").over(order.rowsBetween(Window.unboundedPreceding, -1)) + GAP
    joined = spans.withColumn("_fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn("_passage", F.sum("_fresh").over(order))
    n_words = F.max("past") - F.min("word")
    passages = joined.groupBy("row", "_passage").agg(
        F.first("id").alias(id_col),
        F.min("begin").alias("begin"),
        F.max("end").alias("end"),
        n_words.alias("n_words"),
        F.least(F.sum("removable_words"), n_words).alias("removable_words"),
        F.min_by("cluster", "word").alias("cluster"),
    )
    return passages.where(F.col("n_words") >= min_words).drop("row", "_passage")
