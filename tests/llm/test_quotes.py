"""Quotation linking on made-up threads, against a linker that compares all messages."""

from __future__ import annotations

import random
import re

import pytest

from pluvio.llm import groups, quotes
from pluvio.llm.quotes import link_quotations

SCHEMA = "message_id long, role string, text string"


def quoted(text: str) -> str:
    return "".join(f"\n> {line}" for line in text.split("\n"))


def paths(spark, rows):
    found = link_quotations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    return sorted(r.message_ids for r in found)


def test_threads_with_the_same_short_messages_stay_apart(spark):
    rows = []
    for start, fruit in ((1, "apples"), (11, "pears"), (21, "plums")):
        # Replies quote one message only, or all before them.
        for depth in (1, 9):
            said = [f"Do you like {fruit} {depth}?", "Are you sure?", "Yes", f"Then have some {fruit}."]
            texts = [said[0]]
            for own in said[1:]:
                texts.append(own + quoted(texts[-1] if depth == 9 else texts[-1].split("\n")[0]))
            rows += [(start + i + depth * 100, "user", text) for i, text in enumerate(texts)]
    assert paths(spark, rows) == [list(range(s + d, s + d + 4)) for d in (100, 900) for s in (1, 11, 21)]


def test_parts_and_several_quotes(spark):
    rows = [
        (1, "a", "First point.\n\nSecond point.\n\nThird point."), (2, "b", "Something else\nentirely."), (3, "b", "Second point."),
        (4, "a", "I agree.\n> First point.\n>\n> Third point.\n\nNot so.\n> Something else\n> entirely."), (5, "a", "Why?\n> Something else\n> entirely."),
    ]
    assert paths(spark, rows) == [[1, 4], [2, 5], [3]]


def normal(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def plain_parent(messages, i):
    """The parent by comparing the message's levels and paragraphs with those of all earlier ones."""

    def levels(text):
        out = {}
        for line in text.split("\n"):
            marks = re.match(r"(?:[ \t]*>)*", line)[0].count(">")
            out.setdefault(marks, []).append(re.sub(r"^(?:[ \t]*>)+[ \t]?", "", line))
        return {k: normal("\n".join(v)) for k, v in out.items()}

    asked = {k - 1: v for k, v in levels(messages[i]).items() if k}
    if not asked:
        return None
    votes = {}
    for j in range(i):
        own = levels(messages[j])
        if own.get(0) and {k: v for k, v in own.items() if k <= max(asked)} == asked:
            votes = {j: 2}
        elif own.get(0) and own[0] == asked[0] and 2 not in votes.values():
            votes = {j: 1}
    return max(votes, default=None)


@pytest.mark.parametrize("share", [groups.HEAVY_SHARE, 0.0])
def test_equals_plain_linker(spark, monkeypatch, share):
    if not share:
        # Every passage counts as common.
        monkeypatch.setattr(quotes, "HEAVY_SHARE", 0.0)
        monkeypatch.setattr(quotes, "MANY", 0.0)
    rng = random.Random(3)
    words = ["yes", "no", "why", "rain", "sun", "sure"]
    texts: list[str] = []
    for _ in range(150):
        own = " ".join(rng.choices(words, k=rng.randint(1, 2)))
        if texts and rng.random() < 0.8:
            before = texts[rng.randrange(max(0, len(texts) - 30), len(texts))].split("\n")
            depth = rng.randint(1, 4)
            own += quoted("\n".join(line for line in before if line.count(">") < depth))
        texts.append(own)
    up = {i: plain_parent(texts, i) for i in range(len(texts))}
    expected = []
    for end in set(up) - set(up.values()):
        path = [end]
        while up[path[0]] is not None:
            path.insert(0, up[path[0]])
        expected.append(path)
    assert paths(spark, [(i, "user", text) for i, text in enumerate(texts)]) == sorted(expected)
