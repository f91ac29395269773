"""The corpus operators on small rows made up for the tests: brute-force comparisons, and odd and empty tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pluvio.llm.decontamination import find_leaks
from pluvio.llm.exact_dedup import mark_copies
from pluvio.llm.groups import number_rows
from pluvio.llm.langid import identify_language, train_language_model
from pluvio.llm.licenses import phrase, scan_licenses
from pluvio.llm.mixing import mix_sources
from pluvio.llm.passages import repeated_passages, similar_links, tuned_bands
from pluvio.llm.quality import score_quality, train_line_model
from pluvio.llm.quotes import link_quotations
from pluvio.llm.sharding import assign_shards
from pluvio.llm.simhash import _neighbour_links, near_duplicates, one_of_each

SCHEMA = "doc_id long, text string, lang string, source string, score double, label string, copies string, bucket int"
RARE = [f"word{i}" for i in range(3000)]
ITEM = "Anna has 12 apples and gives 5 of them to her friend Bert before lunch today"


def prose(rng: random.Random, sentences: int, words: list[str] = RARE) -> str:
    return " ".join(" ".join(rng.choices(words, k=rng.randint(3, 12))).capitalize() + "." for _ in range(sentences))


def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    base = prose(rng, 40)
    texts = [
        None, "", " \n\t ", "É", "1 2 3", base, base, base.upper(), base.replace("word1 ", "other "), "x " * 60_000,
        f"{prose(rng, 5)} Released under the MIT License. {prose(rng, 5)}", "under the mit license under the MIT license",
        f"{prose(rng, 3)} said {ITEM.replace('12', '31').replace('Bert', 'Carl')} and left. {prose(rng, 3)}", ITEM,
    ]
    rows = [(i, t, "en", f"s{i % 3}", 0.5, "b", "1", 3) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, "a null id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies_match_a_dictionary(odd_docs, no_docs):
    def digest(text):
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return hashlib.sha256(plain.encode()).hexdigest()

    groups: dict[str, list] = {}
    for row in odd_rows():
        groups.setdefault(digest(row[1]), []).append(row[0])
    found = mark_copies(odd_docs).collect()
    assert len(found) == len(odd_rows())
    for r in found:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups)
    assert mark_copies(no_docs).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 97])
def test_shards_are_gapless_and_level(spark, n):
    docs = spark.range(n).select((F.col("id") % 7).alias("shard"), F.lit("same").alias("text"))
    rows = assign_shards(docs.withColumn("key", F.col("shard")), 4).collect()
    by_shard = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1


def test_shards_do_not_depend_on_partitions(odd_docs, no_docs):
    first, again = (sorted(map(str, assign_shards(d, 3).collect())) for d in (odd_docs, odd_docs.repartition(7)))
    assert first == again and len(first) == len(odd_rows())
    assert assign_shards(no_docs, 3).count() == 0


def test_a_row_repeated_very_often_is_numbered_in_parts(spark):
    docs = spark.range(3000, numPartitions=6).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("same").alias("text"))
    numbered, total = number_rows(docs, "n")
    rows = numbered.collect()
    assert total == 3000 and sorted(r.n for r in rows) == list(range(3000)) and numbered.columns == ["doc_id", "text", "n"]
    again = number_rows(docs.repartition(5), "n")[0].collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mix_meets_its_targets(spark, no_docs):
    rng = random.Random(2)
    rows = [(i, "abc"[i % 3] if i % 10 else None, rng.randint(0, 40), 0.1 + rng.random()) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "id int, source string, size long, quality double")).collect()
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    # Reshare the excess step by step, as the rule is worded.
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    free, left, expected = set(sizes), 1.5 * sum(sizes.values()), {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if full else weights[s] * level for s in full or free}
        left -= sum(expected[s] for s in full)
        free = free - full if full else set()
    assert all(abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert mix_sources(no_docs.select("source", F.lit(1).cast("long").alias("size"), F.lit(1.0).alias("quality"))).count() == 0


def test_licence_places_match_a_plain_scan(odd_docs, no_docs):
    phrases = (phrase("mit", "under the mit license"), phrase("cc-by-nc", "cc by nc"))
    for r in scan_licenses(odd_docs.withColumn("labels", F.lit(1)), phrases).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        starts = [i for p in phrases for i in range(len(words)) if words[i : i + len(p.key_words)] == p.key_words]
        assert (r.n_words, r.n_base) == (len(words), len(starts))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert (r.base_labels == "mit") == bool(starts) and (r.score > 0) == bool(r.labels)
    assert scan_licenses(no_docs, phrases).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in find_leaks(odd_docs, items).collect()}
    assert found == {(12, 7): 2, (13, 7): 0}
    assert find_leaks(no_docs, items).count() == 0 and find_leaks(odd_docs, items.limit(0)).count() == 0


def test_leaks_are_found_with_names_that_open_sentences_and_in_any_case(spark):
    item = "Anna has 12 apples. Anna gives 5 to Bert. How many apples does Anna have left?"
    texts = [item.replace("Anna", "Clara"), ITEM.lower(), ITEM.upper(), f"We read that {item}", item.replace("Anna", "Clara", 1).replace("5", "7")]
    items = spark.createDataFrame([(1, item), (2, ITEM)], "item_id int, text string")
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items).collect()
    # The last text changes a name only where it opens the first sentence.
    assert {(r.doc_id, r.item_id, r.changed_slots) for r in found} == {(0, 1, 1), (1, 2, 0), (2, 2, 0), (3, 1, 0), (4, 1, 1)}


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_match_all_pairs(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    prints = {plain_fingerprint(r[1] or "") for r in odd_rows()}
    assert {r.fingerprint for r in rows} == prints and len(rows) == len(odd_rows())
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    assert all(r.component == min(group[r.fingerprint]) for r in rows)
    kept = one_of_each(odd_docs, near_duplicates(odd_docs))
    assert kept.count() == len({id(g) for g in group.values()}) and kept.columns == odd_docs.columns
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_neighbour_links_connect_what_pairs_connect(distance):
    rng = np.random.default_rng(distance)
    values = np.unique(rng.integers(0, 1 << 12, 150))
    a, b = _neighbour_links(values, distance)
    assert (np.bitwise_count(a ^ b) <= distance).all()

    def components(links):
        label = {v: v for v in values.tolist()}
        for _ in range(len(values)):
            for x, y in links:
                label[x] = label[y] = min(label[x], label[y])
        return label

    pairs = [(x, y) for x in values.tolist() for y in values.tolist() if x < y and (x ^ y).bit_count() <= distance]
    assert components(pairs) == components(zip(a.tolist(), b.tolist())) or components(pairs) == components(list(zip(a.tolist(), b.tolist())))


def test_pasted_passages_are_found(spark, no_docs):
    assert tuned_bands(0.8, 0.95) == 2
    rng = random.Random(1)
    rows, shared = [], set()
    for i in range(12):
        passage = prose(rng, 10)
        for _ in range(2):
            words = prose(rng, 20).split()
            cut = rng.randrange(len(words))
            shared.add(len(rows))
            rows.append((len(rows), " ".join([*words[:cut], passage, *words[cut:]])))
    rows += [(100 + i, "The same short heading of eight words here.\n" + prose(rng, 20)) for i in range(12)]
    rows += [(None, None), (200, ""), (201, "few words")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == shared
    assert sum(r.removable_words == 0 for r in found) == 12
    assert repeated_passages(no_docs).count() == 0


def test_similar_links_connect_what_pairs_connect():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.choice(base, rng.integers(14, 20), replace=False)) for base in rng.integers(0, 1 << 60, (6, 20)) for _ in range(25)]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    found = similar_links(np.concatenate(sets).astype(np.uint64), first, 0.8)
    alike = {(i, j) for i in range(150) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))}
    assert found and all((max(p), min(p)) in alike for p in found)

    def labels(links):
        label = list(range(150))
        for i, j in links:
            label = [label[i] if x == label[j] else x for x in label]
        return [label.index(x) for x in label]

    assert labels(found) == labels(alike)


def test_languages_are_learned(spark, odd_docs, no_docs):
    rng = random.Random(4)
    sounds = {"aa": ["bako", "lami", "tone"], "bb": ["zwirx", "krül", "ștăp"]}
    texts = [(lang, prose(rng, 4, [a + b for a in s for b in s])) for lang, s in sounds.items() for _ in range(60)]
    model = train_language_model(spark.createDataFrame(texts[::2], "lang string, text string"))
    told = identify_language(spark.createDataFrame(texts[1::2], "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in told)
    for r in identify_language(odd_docs, model).collect():
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or ""))
    assert identify_language(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_language(odd_docs, train_language_model(no_docs)).collect()} == {"und"}


def test_quality_is_learned(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 6).replace(". ", ".\n") if i % 2 else prose(rng, 6).replace(" ", "%%% ")) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_line_model(docs, docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in score_quality(docs.where("doc_id >= 80"), model).collect())
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(no_docs, model).count() == 0
    untaught = train_line_model(no_docs, docs.limit(0).select("doc_id", F.lit(1).alias("quality")))
    assert {round(r.score, 6) for r in score_quality(odd_docs, untaught).collect()} == {0.5}


def test_quoted_messages_become_conversations(spark):
    # Made-up messages: two conversations that start with the same words, a quote of an unknown message, and odd rows.
    rows = [
        (1, "user", "Hello there"), (2, "assistant", "Hi! What do you need?\n\nOn Monday you wrote:\n> hello   there"),
        (3, "user", "A map.\n> Hi! What do you need?\n> > Hello there"), (4, "user", "Hello there"),
        (5, "assistant", "Good morning.\n> Hello there"), (6, "user", "Yes.\n> never sent"), (7, "user", None), (None, "user", "lost"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r.conversation_id: r.message_ids for r in found} == {3: [1, 2, 3], 5: [4, 5], 6: [6], 7: [7]}
    assert [m.content for m in next(r for r in found if r.conversation_id == 3).messages][::2] == ["Hello there", "A map."]
    assert link_quotations(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0


def test_long_and_branching_conversations(spark):
    # Made-up messages: a chain of 40, two more answers to its tenth, and an id that two different messages share.
    said = [f"remark number {i}" for i in range(40)]
    rows = [(i, "user", said[i] + (f"\n> {said[i - 1]}" if i else "")) for i in range(40)]
    rows += [(50, "user", f"no\n> {said[9]}"), (51, "user", f"yes\n> {said[9]}\n> > {said[8]}"), (60, "user", "one"), (60, "user", "other")]
    docs = spark.createDataFrame([*rows, rows[-1]], "message_id long, role string, text string")
    found = sorted((r.conversation_id, r.copies, r.message_ids, [m.content for m in r.messages]) for r in link_quotations(docs).collect())
    assert found == [
        (39, 1, list(range(40)), said), (50, 1, [*range(10), 50], [*said[:10], "no"]), (51, 1, [*range(10), 51], [*said[:10], "yes"]),
        (60, 1, [60], ["one"]), (60, 2, [60], ["other"]),
    ]
