"""Licence notices found through a positional index of their rarest words.

Each licence template is a phrase with its words at fixed positions. The index
holds, for every template, the two of its words that the fewest documents
contain. A text is searched only where such a word stands: the word's place
gives the start that the template would have, the second word must stand at
its own relative position, and then the template's key phrase must follow word
for word. Word frequencies are counted over the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text import filled, words


@dataclass(frozen=True)
class Template:
    """``label`` of the licence, wording of its notice, and the part of it that must stand word for word."""

    label: str
    notice: str
    key: str

    @property
    def notice_words(self) -> list[str]:
        return self.notice.split()

    @property
    def key_words(self) -> list[str]:
        return self.key.split()

    @property
    def key_start(self) -> int:
        n = len(self.key_words)
        return next(i for i in range(len(self.notice_words)) if self.notice_words[i : i + n] == self.key_words)


def phrase(label: str, text: str) -> Template:
    return Template(label, text, text)


#: Common licence notices, lower-cased and without punctuation.
NOTICES = (
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge to any person"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` stands; one small row per word reaches the driver."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    present = docs.select(F.explode(F.array_intersect(words(filled(text_col)), known)).alias("word"))
    return {r["word"]: r["n"] for r in present.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _rarest(template: Template, frequency: dict[str, int]) -> list[int]:
    """Positions of the two words with the highest inverse document frequency."""
    tokens = template.notice_words
    in_key = range(template.key_start, template.key_start + len(template.key_words))
    return sorted(in_key, key=lambda i: (frequency.get(tokens[i], 0), i))[:2]


def _starts(tokens: Column, places: Column, template: Template, anchors: list[int]) -> Column:
    """Starts (from 0) of the template's key phrase, found through its rare words."""
    notice = template.notice_words
    first = anchors[0] - template.key_start
    key = F.array(*[F.lit(w) for w in template.key_words])

    def verified(place: Column) -> Column:
        start = place - first
        aligned = start >= 0
        for other in anchors[1:]:
            aligned = aligned & F.get(tokens, (start + other - template.key_start).cast("int")).eqNullSafe(F.lit(notice[other]))
        return aligned & (F.slice(tokens, F.greatest(start, F.lit(0)) + 1, F.lit(len(template.key_words))) == key)

    here = F.filter(places, lambda p: F.get(tokens, p) == F.lit(notice[anchors[0]]))
    return F.transform(F.filter(here, verified), lambda p: p - first)


def _agreement(tokens: Column, starts: Column, template: Template, frequency: dict[str, int], total: int) -> Column:
    """Largest share of the notice's words, weighted by rarity, that stand at their places around a start."""
    weight = {w: math.log((total + 1) / (frequency.get(w, 0) + 0.5)) + 1e-9 for w in template.notice_words}
    whole = sum(weight[w] for w in template.notice_words)

    def share(start: Column) -> Column:
        parts = []
        for i, w in enumerate(template.notice_words):
            at = (start + (i - template.key_start)).cast("int")
            found = (at >= 0) & F.get(tokens, F.greatest(at, F.lit(0))).eqNullSafe(F.lit(w))
            parts.append(F.when(found, F.lit(weight[w] / whole)).otherwise(F.lit(0.0)))
        return reduce(lambda a, b: a + b, parts)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(
    docs: DataFrame, phrases: tuple[Template, ...], notices: tuple[Template, ...] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Adds what is found of licence ``phrases`` and ``notices`` to every row.

    ``n_words`` counts the words of the text (null and empty texts have none);
    ``n_base`` counts the places of all ``phrases``, with ``first_word`` and
    ``last_word`` their smallest and largest start (null without any);
    ``base_labels`` and ``labels`` are sorted, comma-joined labels without and
    with those of ``notices``; ``score`` is the best agreement with a whole
    notice, 0 without any. Rows are neither shuffled nor joined, so repeated
    rows, nulls in other columns and very long texts need no special care.
    Columns of ``docs`` named like the new ones are replaced.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*new)
    kept = [F.col(f"`{c}`") for c in docs.columns]
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in t.notice_words})
    frequency = document_frequencies(docs, vocabulary, text_col)
    total = max(frequency.values(), default=1)
    anchors = [_rarest(t, frequency) for t in templates]
    index = sorted({t.notice_words[a[0]] for t, a in zip(templates, anchors)})

    tokens, places = F.col("_words"), F.col("_places")
    rare = F.array(*[F.lit(w) for w in index])
    found = F.when(
        F.arrays_overlap(tokens, rare),
        F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.get(tokens, i).isin(index)),
    )
    located = docs.withColumn("_words", words(filled(text_col))).withColumn("_places", found)
    starts = [F.when(places.isNotNull(), _starts(tokens, places, t, a)) for t, a in zip(templates, anchors)]
    hits = located.select(*kept, tokens, places, *[s.alias(f"_s{i}") for i, s in enumerate(starts)])

    def labels(count: int) -> Column:
        named = [F.when(F.size(f"_s{i}") > 0, F.lit(t.label)) for i, t in enumerate(templates[:count])]
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ","), F.lit(""))

    base = F.flatten(F.array(*[F.coalesce(f"_s{i}", F.array().cast("array<int>")) for i in range(len(phrases))]))
    scores = [
        F.when(F.size(f"_s{i}") > 0, _agreement(tokens, F.col(f"_s{i}"), t, frequency, total)).otherwise(F.lit(0.0))
        for i, t in enumerate(templates)
    ]
    return hits.select(
        *kept,
        F.size(tokens).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels(len(phrases)).alias("base_labels"),
        labels(len(templates)).alias("labels"),
        F.when(places.isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(*scores))).alias("score"),
    )
