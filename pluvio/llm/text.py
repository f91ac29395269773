"""Column expressions over texts, shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII letters and digits and of every character outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Runs of anything but ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"


def filled(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only. Texts wholly in ASCII take the fast built-in path."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased, in order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def token_count(text: str | Column) -> Column:
    """How many runs without ASCII white space a text has; 0 for null."""
    return F.regexp_count(filled(text), F.lit(TOKEN)).cast("long")
