"""Conversations rebuilt from messages that quote the messages they answer.

Quote marks give every line its level: level 1 is the message that is answered,
level 2 the one before it, and so on. A message is found by its text together
with all that it quotes in turn, or else by the quoted passages: each paragraph
names the latest earlier message that holds it, and the message named most is
the one answered. So a common short message is found in its own context, and
replies that quote a part, or several messages, find theirs too.
Following the links from each last message gives the conversation in reply
order, without quotes. Links are followed in leaps of 1, 2, 4, ... messages, so
a long conversation takes few steps and no message but the last keeps its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.groups import HEAVY_SHARE
from pluvio.llm.text import filled
from pluvio.session import cut_lineage

MARKS = r"^(?:[ \t]*>)+[ \t]?"
INTRODUCTION = r"^[> \t]*On .{1,200} wrote:\s*$"


def levelled_lines(text: Column) -> Column:
    """The lines of a message with their quote ``level`` and without its marks; lines that only introduce a quote are left out."""
    lines = F.filter(F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n"), lambda line: ~line.rlike(INTRODUCTION))

    def read(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        level = F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))
        return F.struct(level.alias("level"), F.regexp_replace(line, MARKS, "").alias("text"))

    return F.transform(lines, read)


def _normal(text: Column) -> Column:
    """Lower case, with every run of white space and punctuation as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{P}]+", " "))


def _at_level(lines: Column, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["text"]), "\n")


def _paragraphs(lines: Column, level: int) -> Column:
    """The normalised paragraphs at one level; lines of other levels part them like blank ones."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")
    return F.array_distinct(F.filter(F.transform(F.split(text, r"\n\s*\n"), _normal), lambda x: x != ""))


def _histories(lines: Column, top: int) -> Column:
    """Digests of the text from level ``top`` down to each deeper level, each built on the one before."""
    levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))

    def deeper(done: Column, level: Column) -> Column:
        before = F.element_at(F.concat(F.array(F.lit("")), done), -1)
        return F.concat(done, F.array(F.md5(F.concat_ws("\n", before, (level - top).cast("string"), _normal(_at_level(lines, level))))))

    return F.aggregate(F.filter(levels, lambda level: level >= top), F.array().cast("array<string>"), deeper)


#: Ranges of ids into which the messages that share a very common passage are split.
RANGES = 256
#: Rows that a key must have before it is split.
MANY = 1000.0


def latest_holders(asking: DataFrame, holders: DataFrame) -> DataFrame:
    """``asking`` (key, id, row, weight) with ``holder``, the latest message in ``holders`` (key, id, row) with that key and a smaller id.

    Both sides of a key are sorted by id together. A key that more than a
    thousandth of all rows share is split into ranges of ids, each of which
    starts from the last holder before it.
    """
    one = F.struct("id", "row")
    events = cut_lineage(
        holders.select("key", "id", one.alias("held"), F.lit(None).cast("long").alias("row"), F.lit(0).alias("weight")).union(
            asking.select("key", "id", F.lit(None).cast("struct<id:bigint,row:bigint>"), "row", "weight")
        )
    )
    low, high, total = events.agg(F.min("id"), F.max("id"), F.count("*")).first()
    heavy = cut_lineage(events.groupBy("key").agg(F.count("*").alias("_n")).where(F.col("_n") > max((total or 0) * HEAVY_SHARE, MANY)).select("key"))

    def latest(rows: DataFrame, *part: str) -> DataFrame:
        earlier = Window.partitionBy(*part).orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("holder", F.max("held").over(earlier)).where("row is not null")

    columns = ["row", "weight", "holder"]
    found = latest(events.join(F.broadcast(heavy), "key", "left_anti"), "key").select(*columns)
    if not heavy.isEmpty():
        share = (F.col("id") - F.lit(low)).cast("double") / F.lit(float(high - low + 1))
        ranged = events.join(F.broadcast(heavy), "key").withColumn("range", F.floor(share * RANGES).cast("int"))
        before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranged.groupBy("key", "range").agg(F.max("held").alias("_last")).withColumn("_start", F.max("_last").over(before)).drop("_last")
        split = latest(ranged, "key", "range").join(F.broadcast(starts), ["key", "range"])
        found = found.union(split.select("row", "weight", F.coalesce("holder", "_start").alias("holder")))
    return found.where("holder is not null")


def _referenced(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """``rows`` joined with the row of ``table`` (unique by ``table_key``) that ``key`` names; rows without one are dropped.

    Many rows may name the same one: those that more than a thousandth name are broadcast.
    """
    rows, named = rows.where(F.col(key).isNotNull()), table.withColumnRenamed(table_key, key)
    limit = max(1.0, rows.count() * HEAVY_SHARE)
    heavy = cut_lineage(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit).select(key))
    if heavy.isEmpty():
        return rows.join(named, key)
    hot = rows.join(F.broadcast(named.join(F.broadcast(heavy), key, "left_semi")), key)
    return hot.unionByName(rows.join(F.broadcast(heavy), key, "left_anti").join(named, key))


#: A passage found with all that it quotes outweighs any number of single paragraphs.
WHOLE = 1 << 20


def parents(messages: DataFrame) -> DataFrame:
    """row, up: every message of ``messages`` (row, id, lines) that answers an earlier one, and that one."""
    said = _normal(_at_level(F.col("lines"), F.lit(0))) != ""
    own, quoted = _paragraphs(F.col("lines"), 0), _paragraphs(F.col("lines"), 1)
    keyed = cut_lineage(
        messages.select(
            "row", "id",
            F.when(said, F.concat(_histories(F.col("lines"), 0), F.transform(own, lambda p: F.md5(F.concat(F.lit("p"), p))))).alias("held"),
            F.array_compact(F.array(F.when(F.size(quoted) > 0, F.element_at(_histories(F.col("lines"), 1), -1)))).alias("whole"),
            F.transform(quoted, lambda p: F.md5(F.concat(F.lit("p"), p))).alias("parts"),
        )
    )
    holders = keyed.select("id", "row", F.explode("held").alias("key")).withColumn("key", F.unhex("key"))
    asks = keyed.select("id", "row", F.explode("whole").alias("key"), F.lit(WHOLE).alias("weight")).union(
        keyed.select("id", "row", F.explode("parts").alias("key"), F.lit(1).alias("weight"))
    )
    found = latest_holders(asks.withColumn("key", F.unhex("key")), holders)
    votes = found.groupBy("row", "holder").agg(F.sum("weight").alias("votes"))
    return votes.groupBy("row").agg(F.max_by("holder", F.struct("votes", "holder"))["row"].alias("up"))


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation that ends in a message nobody quotes.

    Returns ``conversation_id`` (id of the last message), ``copies`` (how many
    rows repeat the last one), ``n_turns``, ``message_ids`` and ``messages`` (role
    and content, first message first). Ids are whole numbers that grow with
    time; a message answers an earlier one only, and of several that fit
    equally well the latest. Quotes of unknown messages are dropped and start a
    conversation. Null and empty texts are messages with empty content that
    nobody can quote; rows with a null id are left out, as nothing can refer to
    them; rows equal in id, role and text are one message; different messages
    with the same id are all kept; an empty table gives no rows; other columns
    are not read.
    """
    kept = messages.where(F.col(id_col).isNotNull())
    split = cut_lineage(
        kept.select(
            F.col(id_col).cast("long").alias("id"), F.col(role_col).alias("role"), levelled_lines(filled(text_col)).alias("lines"),
            F.xxhash64(F.col(role_col), filled(text_col)).alias("said"), F.monotonically_increasing_id().alias("row"),
        )
    )
    # Of rows that repeat, links name the last one, so that it stands for them all.
    once = cut_lineage(split.groupBy("id", "said").agg(F.max("row").alias("row"), F.count("*").alias("copies")).drop("id", "said"))
    links = cut_lineage(parents(split))

    # leaps[k] leads from a message to the one 2**k before it.
    leaps, further = [], links
    while not further.isEmpty():
        leaps.append(further)
        onward = further.select(F.col("row").alias("_from"), F.col("up").alias("_up"))
        further = cut_lineage(_referenced(further, "up", onward, "_from").select("row", F.col("_up").alias("up")))
    last = once.join(links.select(F.col("up").alias("row")).distinct(), "row", "left_anti")
    turns = last.select(F.col("row").alias("end"), "copies", F.col("row").alias("message"), F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(leaps))):
        before = _referenced(turns, "message", leaps[k], "row").select("end", "copies", F.col("up").alias("message"), F.col("back") + (1 << k))
        turns = cut_lineage(turns.union(before))
    content = F.trim(_at_level(F.col("lines"), F.lit(0))).alias("content")
    spoken = _referenced(turns, "message", split.select("row", "id", "role", content), "row")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("turn"), "id", "role", "content")))
    return spoken.groupBy("end").agg(F.first("copies").alias("copies"), ordered.alias("_turns")).select(
        F.element_at("_turns", -1)["id"].alias("conversation_id"),
        "copies",
        F.size("_turns").alias("n_turns"),
        F.col("_turns.id").alias("message_ids"),
        F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"),
    )
