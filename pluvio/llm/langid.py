"""Language identification from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its letter sequences of three and
four bytes within and at the edges of words; a linear softmax turns it into
language probabilities. The model is trained by stochastic gradient descent on
a bounded sample of labelled texts. Since averaging and the output layer are
both linear, prediction adds up one precomputed score per sequence and language.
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

BUCKETS = 1 << 14
LENGTHS = (3, 4)
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


def _subwords(data: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """For each length, where a subword starts and its bucket. Other bytes than letters mark the edges of words."""
    codes = np.concatenate((_LETTERS[data], np.zeros(LENGTHS[-1], np.uint32)))
    n, found = len(data), []
    for length in LENGTHS:
        inner = codes[1 : n + 1] > 0
        mixed = codes[:n].copy()
        for i in range(1, length):
            if 1 < i < length - 1:
                inner &= codes[i : n + i] > 0
            mixed = mixed * np.uint32(0x01000193) + codes[i : n + i]
        at = np.flatnonzero(inner)
        mixed = mixed[at] * np.uint32(0x9E3779B1)
        found.append((at, (mixed >> np.uint32(32 - 14)).astype(np.int32)))
    return codes, found


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket and language, the bias, and the calibration of their softmax."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text; each text must start with a character that is no letter."""
        data, starts = text_bytes(texts)
        sums = np.zeros((len(starts), len(self.languages) + 1))
        edges = _LETTERS == 0
        for begin, end in blocks(data, edges):
            values = np.zeros((end - begin, sums.shape[1]), np.float32)
            for at, bucket in _subwords(data[begin:end])[1]:
                values[at, :-1] += self.scores[bucket]
                values[at, -1] += 1
            spread_sums(values, starts, begin, sums)
        return _softmax((sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _edged(text_col: str) -> Column:
    """The text after a blank, which keeps subwords from reaching into the text before it."""
    return F.concat(F.lit(" "), filled(text_col))


def _bag(texts: pa.Array) -> pa.Array:
    """The subword buckets of each text and their shares."""
    data, starts = text_bytes(texts)
    ends = np.append(starts[1:], len(data))
    bags = []
    for a, b in zip(starts, ends):
        counts = np.zeros(BUCKETS)
        for begin, end in blocks(data[a:b], _LETTERS == 0):
            for _, bucket in _subwords(data[a + begin : a + end])[1]:
                counts += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        bags.append({"bucket": used, "share": (counts[used] / max(counts.sum(), 1)).astype(np.float32)})
    return pa.array(bags, pa.struct([("bucket", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_language: int = 600,
    dimensions: int = 16,
    epochs: int = 6,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Learns the languages in ``label_col`` from about ``rows_per_language`` texts of each.

    The sample is drawn by a hash of the text, so reruns agree. A fifth of it
    is set aside to fit the temperature of the softmax and the least score at
    which predictions are right with the wanted ``precision``. Rows without a
    text or label are not used; without any, the model knows no language.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("_text"), F.col(label_col).alias("_label")
    )
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    drawn = known.where(unit_interval(F.col("_text"), F.lit(seed)) < shares[F.col("_label")])
    bag = F.arrow_udf(_bag, "struct<bucket:array<int>,share:array<float>>")
    table = drawn.select("_label", bag(_edged("_text")).alias("bag"), F.xxhash64("_text").alias("_order")).toArrow()
    rows = sorted(zip(table["_order"].to_pylist(), table["_label"].to_pylist(), range(table.num_rows)))
    bags = table["bag"].combine_chunks()
    fields = [bags.field(i) for i in range(2)]
    examples = [
        (fields[0][i].values.to_numpy(), fields[1][i].values.to_numpy()[:, None], languages.index(label))
        for _, label, i in rows if len(fields[0][i].values)
    ]
    held, fit = examples[::5], [x for i, x in enumerate(examples) if i % 5]

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32), np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(fit)):
            bucket, share, label = fit[i]
            mean = (embeddings[bucket] * share).sum(axis=0)
            error = _softmax(mean @ output + bias).astype(np.float32)
            error[label] -= 1
            step = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # Shares are small; the embeddings' step is scaled up to the length of the average's gradient.
            embeddings[bucket] -= rate * 10 * share * step
    scores = embeddings @ output
    logits = np.array([(scores[b] * s).sum(axis=0) + bias for b, s, _ in held]).reshape(-1, len(languages))
    truth = np.array([label for *_, label in held], int)
    return LanguageModel(languages, scores.astype(np.float32), bias, *_calibrate(logits, truth, precision))


def _calibrate(logits: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    """The temperature with the highest likelihood, and the least score from which on predictions reach ``precision``."""
    if not len(truth):
        return 1.0, 0.0
    candidates = np.geomspace(0.05, 20, 61)
    # One label in a hundred may be wrong, so no temperature makes the model certain of everything.
    logs = [np.log(_softmax(logits / t) + 1e-12) for t in candidates]
    likelihood = [0.99 * x[np.arange(len(truth)), truth].mean() + 0.01 * x.mean() for x in logs]
    temperature = float(candidates[int(np.argmax(likelihood))])
    p = _softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = (p.argmax(axis=1) == truth)[order]
    enough = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
    return temperature, float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its probability ``score`` and ``accepted`` to every row.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if the model knows no language. ``accepted`` is false where the
    score is below the model's least score; the likeliest language is still
    named. Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    if not model.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    @F.arrow_udf("struct<lang:int,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        p = model.probabilities(texts)
        best = p.argmax(axis=1)
        fields = [pa.array(best, pa.int32()), pa.array(p[np.arange(len(p)), best], pa.float64())]
        return pa.StructArray.from_arrays(fields, names=["lang", "score"])

    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    names = F.array(*[F.lit(x) for x in model.languages])
    return docs.select(*kept, letter.alias("_letter"), predicted(_edged(text_col)).alias("_p")).select(
        *kept,
        F.when(F.col("_letter"), F.get(names, F.col("_p.lang"))).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letter"), F.col("_p.score")).otherwise(0.0).alias("score"),
        (F.col("_letter") & (F.col("_p.score") >= model.least_score)).alias("accepted"),
    )
