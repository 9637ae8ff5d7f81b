"""Token and number patterns shared by the text parsers and jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"  # a plain decimal number, optional exponent
WHOLE = r"^[+-]?[0-9]+\z"                                          # a whole number
NULL_TOKENS = ["", "NULL", "\\N"]                                  # spellings of a missing field in text exports


def as_double(s: Column) -> Column:
    """The text as a double when it is a decimal number, else null."""
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def as_int(s: Column) -> Column:
    """The text as an int when it is a whole number, else null."""
    return F.when(s.rlike(WHOLE), s.try_cast("int"))


def is_null_token(trimmed: Column) -> Column:
    return trimmed.isin(*NULL_TOKENS)


def space_words(text: Column) -> Column:
    """Split at every single space and drop empty tokens; tabs stay inside
    tokens."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def lower_words(text: Column) -> Column:
    """Lower-case (Unicode rules) and split at runs of whitespace, dropping
    empty tokens; punctuation stays part of a token."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda t: t != "")


def any_contains(arr: Column, keyword: str) -> Column:
    """True when some element contains ``keyword``; null or empty arrays
    give false."""
    return F.coalesce(F.exists(arr, lambda x: x.contains(keyword)), F.lit(False))


def split_fields(text: Column, sep: str, n: int) -> list[Column]:
    """The first ``n`` trimmed fields of a separated string (missing fields
    are null; ``get`` never raises on a short row)."""
    parts = F.split(text, sep)
    return [F.trim(F.get(parts, i)) for i in range(n)]
