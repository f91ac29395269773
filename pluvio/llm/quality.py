"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The evidence for a line comes from its own features
and those of the lines before and after it, and neighbouring lines tend to
share their label. The probability of each line being good follows from the
forward-backward recursion; a document's score is their mean weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.buffers import blocks, spread_sums, text_bytes
from pluvio.llm.groups import unit_interval
from pluvio.llm.text import filled

#: Per line: bytes, letters, capitals, digits, marks other than plain punctuation, words, words like the one before, full stops.
COUNTS = 8
FEATURES = 8
GOOD = 1

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_KINDS = np.zeros((256, 5), np.float32)
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
_KINDS[65:91, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[list(rb"|%#$&*!<>{}[]\^~=_+@/"), 3] = 1
_KINDS[ord("."), 4] = 1


def _line_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The counts above for the lines that start at ``starts``."""
    sums = np.zeros((len(starts), COUNTS))
    for begin, end in blocks(data, _BLANK):
        part = data[begin:end]
        blank = _BLANK[part]
        values = np.zeros((len(part), COUNTS), np.float32)
        values[:, 0] = 1
        kinds = _KINDS[part]
        values[:, 1:5], values[:, 7] = kinds[:, :4], kinds[:, 4]
        word = ~blank
        first = np.flatnonzero(word & np.concatenate(([True], blank[:-1])))
        last = np.flatnonzero(word & np.concatenate((blank[1:], [True])))
        values[first, 5] = 1
        if len(first):
            # A word is told by its length and the sums of its bytes, plain and weighted by place.
            plain = np.concatenate(([0], np.cumsum(part, dtype=np.int64)))
            placed = np.concatenate(([0], np.cumsum(part * np.arange(len(part), dtype=np.int64))))
            total = plain[last + 1] - plain[first]
            order = placed[last + 1] - placed[first] - first * total
            same = (total[1:] == total[:-1]) & (order[1:] == order[:-1]) & ((last - first)[1:] == (last - first)[:-1])
            values[first[1:][same], 6] = 1
        spread_sums(values, starts, begin, sums)
    return sums


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours, their lengths, and the lines of each text.

    Each text must start with a line break, so each has at least one line.
    """
    data, offsets = text_bytes(texts)
    starts = np.flatnonzero(data == 10)
    counts = _line_counts(data, starts)
    lines = np.diff(np.append(np.searchsorted(starts, offsets), len(starts)))
    length, letters, capitals, digits, marks, words, repeats, stops = counts.T
    per_word = np.maximum(words, 1)
    own = np.stack([
        np.ones(len(starts)),
        np.log1p(length) / 5,
        capitals / np.maximum(letters, 1),
        digits / np.maximum(length, 1),
        np.minimum(marks / per_word, 3),
        repeats / per_word,
        stops / per_word,
        np.minimum(letters / per_word / 10, 3),
    ], axis=1)
    first = np.concatenate(([0], np.cumsum(lines)[:-1])).astype(int)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + lines - 1] = 0
    return np.concatenate((own, before, after), axis=1), length, lines


@dataclass(frozen=True)
class LineModel:
    """``weights`` give the evidence for good over bad of a line, ``bond`` that two neighbours agree."""

    weights: np.ndarray
    bond: float

    def good(self, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The probability of each line being good."""
        return _marginals(features @ self.weights, self.bond, lines)[0]


def _marginals(evidence: np.ndarray, bond: float, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: P(line is good), and P(line agrees with the one before), 0 for first lines.

    Messages are log-odds. Chains are ordered by length, so step t works on a
    leading part of them.
    """
    first = np.concatenate(([0], np.cumsum(lines)[:-1])).astype(int)
    order = np.argsort(-lines, kind="stable")
    first, length = first[order], lines[order]
    forward, backward = evidence.copy(), np.zeros(len(evidence))

    def passed(odds: np.ndarray) -> np.ndarray:
        """What a neighbour with these log-odds says about a line."""
        return np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond)

    steps = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(steps), side="left")
    for t in range(1, steps):
        i = first[: alive[t]] + t
        forward[i] += passed(forward[i - 1])
    for t in range(steps - 1, 0, -1):
        i = first[: alive[t]] + t
        backward[i - 1] = passed(backward[i] + evidence[i])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
    agree = np.zeros(len(evidence))
    inner = np.ones(len(evidence), bool)
    inner[first] = False
    i = np.flatnonzero(inner)
    left, right = forward[i - 1], evidence[i] + backward[i]
    same = np.logaddexp(left + right, 0) + bond
    agree[i] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - same, -50, 50)))
    return good, agree


def _broken(text_col: str) -> Column:
    """The text after a line break."""
    return F.concat(F.lit("\n"), filled(text_col))


def _features(texts: pa.Array) -> pa.Array:
    features, _, lines = line_features(texts)
    ends = np.cumsum(lines)
    parts = [features[b - n : b].astype("<f4").tobytes() for b, n in zip(ends, lines)]
    return pa.StructArray.from_arrays([pa.array(parts, pa.binary()), pa.array(lines, pa.int32())], names=["features", "lines"])


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_label: int = 1500,
    max_bytes: int = 200_000,
    steps: int = 300,
    seed: int = 0,
) -> LineModel:
    """Fits the field to about ``rows_per_label`` labelled texts of each label, 1 for good and 0 for bad.

    ``labels`` has id_col and label_col. The sample is drawn from it by a hash
    of the id, so reruns agree, and is small enough to meet the documents where
    they are. Every line of a text carries the text's label. Texts above
    ``max_bytes`` and null texts, ids and labels are not used for fitting;
    without any text, every line is as likely good as bad.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")
    )
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    width = 3 * FEATURES
    if not counts:
        return LineModel(np.zeros(width), 0.0)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_label / n))])
    sample = F.broadcast(known.where(unit_interval(F.col("_id"), F.lit(seed)) < shares[F.col("_label")]))
    texts = docs.where(F.octet_length(text_col) <= max_bytes).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    of_lines = F.arrow_udf(_features, "struct<features:binary,lines:int>")
    table = texts.join(sample, "_id").select("_label", F.xxhash64("_text").alias("_order"), of_lines(_broken("_text")).alias("f")).toArrow()
    rows = sorted(table.select(["_order", "_label", "f"]).to_pylist(), key=lambda r: (r["_order"], r["_label"]))
    if not rows:
        return LineModel(np.zeros(width), 0.0)
    features = np.frombuffer(b"".join(r["f"]["features"] for r in rows), "<f4").reshape(-1, width).astype(float)
    lines = np.array([r["f"]["lines"] for r in rows])
    label = np.array([r["_label"] for r in rows], float)
    # Both labels weigh as much as they do among all labelled rows.
    weight = np.array([counts[int(x)] for x in label]) / np.array([(label == x).sum() for x in label])
    weight = weight / weight.sum()
    return _fit(features, lines, label, weight, steps)


def _fit(features: np.ndarray, lines: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int) -> LineModel:
    """Maximises the weighted conditional likelihood of the lines' labels by Adam, with a small ridge penalty."""
    truth, share = np.repeat(label, lines), np.repeat(weight, lines)
    inner = np.ones(len(truth), bool)
    inner[np.concatenate(([0], np.cumsum(lines)[:-1])).astype(int)] = False
    point = np.zeros(features.shape[1] + 1)
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for t in range(1, steps + 1):
        good, agree = _marginals(features @ point[:-1], point[-1], lines)
        slope = np.append(features.T @ (share * (truth - good)), (share * (1 - agree))[inner].sum()) - 1e-3 * point
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point = point + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return LineModel(point[:-1], float(point[-1]))


def score_quality(docs: DataFrame, model: LineModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Adds ``name``, the length-weighted mean probability of the text's lines being good, to every row.

    Null and empty texts count as one empty line. Repeated rows get equal
    scores, an empty table stays empty, and a column named ``name`` is replaced.
    """

    @F.arrow_udf("double")
    def mean_good(texts: pa.Array) -> pa.Array:
        features, length, lines = line_features(texts)
        if not len(lines):
            return pa.array([], pa.float64())
        first = np.concatenate(([0], np.cumsum(lines)[:-1])).astype(int)
        good = model.good(features, lines)
        return pa.array(np.add.reduceat(good * length, first) / np.add.reduceat(length, first), pa.float64())

    return docs.withColumn(name, mean_good(_broken(text_col)))
