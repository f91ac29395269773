"""Benchmark leaks found through templates, so that changed numbers and names do not hide them.

Numbers, units after numbers and names become typed placeholders. A capital does
not tell whether the word that opens a sentence is a name, and texts in lower
case or capitals show no names, so words are read in three forms: without
names, with names inside sentences only, and with every capitalised word as a
name. Windows of the canonical words of benchmark items are hash-joined with those of the
documents. Windows with no more than one plain word would fit any table of numbers or list of names;
they are compared word for word. A leak is a run of windows at one alignment that covers most of an
item and replaces each of the item's slot values by one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.groups import only_rows
from pluvio.llm.text import filled
from pluvio.session import cut_lineage

#: A number with its separators, or a word with the mark that ends its sentence.
PIECE = r"\d+(?:[.,:/]\d+)*|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[.!?:]*"
END_MARKS = ".!?:"
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Units of measure and money that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l s min h hr hrs hours hour minutes minute seconds days day weeks "
    "months years miles meters metres feet inches grams pounds litres liters dollars euros cents percent eur usd"
).split()
#: Windows of at most this many rows are broadcast (16 bytes each); larger benchmarks are joined by shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000


def template_words(docs: DataFrame, text_col: str, kept: list[Column]) -> DataFrame:
    """``kept`` columns with the raw words ``_raw`` of each text and their canonical forms.

    A canonical word is in lower case without its end mark, or the placeholder
    of its type. In ``_canon``, a name is a capitalised word that does not open a
    sentence, in ``_named`` any capitalised word, and ``_plain`` has no names.
    Words in capitals throughout, and single letters, are no names.
    """
    split = docs.select(*kept, F.regexp_extract_all(filled(text_col), F.lit(PIECE), F.lit(0)).alias("_raw"))
    low = F.transform("_raw", lambda piece: F.rtrim(F.lower(piece), F.lit(END_MARKS)))
    lowered = split.select(*split.columns, low.alias("_low"))
    raw = F.col("_raw")

    def capitalised(piece: Column, word: Column) -> Column:
        # Digits and A-Z sort before "[", and a-z between it and the letters outside ASCII.
        capital = (piece < "[") | ((word > "~") & (F.substring(piece, 1, 1) != F.substring(word, 1, 1)))
        return capital & (F.substring(piece, 2, 1) == F.substring(word, 2, 1)) & (F.length(word) > 1)

    def canonical(word: Column, i: Column) -> Column:
        before = F.get(raw, i - 1)
        return (
            F.when(word < ":", F.lit(NUMBER))
            .when(capitalised(F.get(raw, i), word) & (i > 0) & ~F.substring(before, -1, 1).isin(*END_MARKS), F.lit(NAME))
            .when((i > 0) & (before < ":") & word.isin(UNITS), F.lit(UNIT))
            .otherwise(word)
        )

    # Placeholders sort before all words.
    named = F.transform("_canon", lambda word, i: F.when((word > "@") & capitalised(F.get(raw, i), word), F.lit(NAME)).otherwise(word))
    plain = F.transform("_canon", lambda word, i: F.when(word == NAME, F.get("_low", i)).otherwise(word))
    read = lowered.withColumn("_canon", F.transform("_low", canonical))
    return read.select(*split.columns, "_low", "_canon", named.alias("_named"), plain.alias("_plain"))


FORMS = ("_canon", "_named", "_plain")
#: The words as they stand, in lower case: the form of windows that are nearly all placeholders.
EXACT = "_low"


def _open(form: str, at: Column, width: int) -> Column:
    """Whether a window has no more than one plain word; placeholders sort before all words."""
    return sum(((F.get(form, at + k) < "@").cast("int") for k in range(width)), F.lit(0)) >= width - 1


def _form_places(form: str, width: int) -> Column:
    """Where windows of a form start; of the other forms only those that differ from ``_canon``, or that it leaves nearly all open."""
    last = F.size("_canon") - width
    if form == EXACT:
        return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), lambda at: _open("_canon", at, width)))
    if form == "_canon":
        return F.when(last >= 0, F.sequence(F.lit(0), last))
    changed = F.filter(F.sequence(F.lit(0), F.size("_canon") - 1), lambda i: F.get(form, i) != F.get("_canon", i))
    around = F.transform(changed, lambda i: F.sequence(F.greatest(i - width + 1, F.lit(0)), F.least(i, last)))
    return F.when(last >= 0, F.array_distinct(F.flatten(around)))


def _hash(at: Column, width: int, form: str) -> Column:
    return F.xxhash64(*[F.get(F.col(form), at + k) for k in range(width)])


def template_windows(words: DataFrame, width: int, forms: tuple[str, ...]) -> DataFrame:
    """A row per window of canonical words and form: its hash ``_h`` and start ``_at``, and its raw words ``_slots`` if it has placeholders."""
    marks = F.array(F.lit(NUMBER), F.lit(UNIT), F.lit(NAME))

    def windows(form: str) -> Column:
        def window(at: Column) -> Column:
            slots = F.when(F.arrays_overlap(F.slice(form, at + 1, F.lit(width)), marks), F.slice("_raw", at + 1, F.lit(width)))
            # Only windows of items are asked whether they are nearly all open; elsewhere the column is dropped unread.
            loose = _open(form, at, width).alias("_loose")
            strict = F.lit(form in ("_canon", EXACT)).alias("_strict")
            return F.struct(_hash(at, width, form).alias("_h"), at.alias("_at"), slots.alias("_slots"), strict, F.lit(form == EXACT).alias("_exact"), loose)

        return F.transform(_form_places(form, width), window)

    names = [c for c in words.columns if c not in ("_raw", EXACT, *FORMS)]
    return words.select(*names, F.inline(F.concat(*map(windows, forms))))


def _suspects(
    docs: DataFrame, items: DataFrame, text_col: str, kept: list[Column], width: int, share: float, forms: tuple[str, ...]
) -> DataFrame:
    """id and text hash of the documents that hold enough of an item's windows, wherever they stand."""
    words = template_words(docs, text_col, kept)

    def hashes(form: str) -> Column:
        return F.transform(_form_places(form, width), lambda at: _hash(at, width, form))

    windows = words.select("_id", "text_hash", F.explode(F.concat(*map(hashes, forms))).alias("_h"))
    item = ["_id", "text_hash", "_item", "_item_text"]
    found = windows.join(items.select("_item", "_item_text", "_item_at", "_windows", "_h"), "_h").groupBy(*item).agg(
        F.size(F.collect_set("_item_at")).alias("_n"), F.first("_windows").alias("_windows")
    )
    return found.where(F.col("_n") >= F.col("_windows") * share).select("_id", "text_hash").distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Returns id_col, item_col, ``text_hash`` (of the document's text), ``coverage``
    (share of the item's windows found, at least ``share``), ``first_word``
    (where the passage starts) and ``changed_slots`` (item values replaced by
    others). Rows of equal id and text are one document. Documents or items
    that are null, empty or shorter than ``width`` words match nothing; null
    ids are kept as null; empty tables give no rows; other columns are not read.

    Documents that hold enough windows of an item are found first; only these
    are searched again with the places and raw words of their windows.
    """
    item_key = [F.col(item_col).alias("_item"), F.xxhash64(F.col(item_text_col)).alias("_item_text")]
    items = template_windows(template_words(benchmark, item_text_col, item_key), width, (*FORMS, EXACT)).distinct()
    items = cut_lineage(items.where(F.col("_exact") | ~F.col("_loose")))
    forms = FORMS if items.where("_exact").isEmpty() else (*FORMS, EXACT)
    items = items.select("_item", "_item_text", "_h", F.col("_at").alias("_item_at"), F.col("_slots").alias("_item_slots"), F.col("_strict").alias("_item_strict"))
    lengths = items.groupBy("_item", "_item_text").agg(F.countDistinct("_item_at").alias("_windows"))
    items = items.join(lengths.select(F.col("_item_text"), "_windows").distinct(), "_item_text")
    if items.count() <= MAX_BROADCAST_WINDOWS:
        items = F.broadcast(items)
    key = [F.col(id_col).alias("_id"), F.xxhash64(filled(text_col)).alias("text_hash")]
    suspects = cut_lineage(_suspects(docs, items, text_col, key, width, share, forms)).withColumnRenamed("_id", id_col)
    found = template_windows(template_words(only_rows(docs, suspects, id_col, text_col), text_col, key), width, forms).join(items, "_h")
    item = ["_id", "text_hash", "_item", "_item_text"]
    aligned = found.withColumn("_shift", F.col("_at") - F.col("_item_at"))
    pairs = F.arrays_zip(F.col("_item_slots").alias("was"), F.col("_slots").alias("now"))
    # Windows without names at sentence openings also make a run of their own, which a name changed only there does not spoil.
    both = F.when(F.col("_strict") & F.col("_item_strict"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    runs = aligned.withColumn("_run", F.explode(both)).groupBy(*item, "_shift", "_run").agg(
        F.collect_set("_item_at").alias("_found"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("_pairs"),
        F.first("_windows").alias("_windows"),
    )
    # The case of the copy does not count: a name may stand there in lower case or capitals.
    plain = F.transform(
        "_pairs", lambda p: F.struct(F.rtrim(p["was"], F.lit(END_MARKS)).alias("was"), F.rtrim(F.lower(p["now"]), F.lit(END_MARKS)).alias("now"))
    )
    runs = runs.withColumn("_pairs", F.array_distinct(plain))
    one_value_each = F.size(F.array_distinct(F.col("_pairs.was"))) == F.size("_pairs")
    leaks = runs.where(one_value_each).groupBy(*item).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_n"),
        F.first("_windows").alias("_windows"),
        F.greatest(F.min("_shift"), F.lit(0)).cast("long").alias("first_word"),
        F.max(F.size(F.filter("_pairs", lambda p: F.lower(p["was"]) != p["now"]))).alias("changed_slots"),
    )
    coverage = F.col("_n") / F.col("_windows")
    return leaks.where(coverage >= share).select(
        F.col("_id").alias(id_col), F.col("_item").alias(item_col), "text_hash", coverage.alias("coverage"), "first_word", "changed_slots"
    )
