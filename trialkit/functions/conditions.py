"""Splitting a multi-valued conditions text into clean condition names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialkit.functions.text import strip_unicode

DEFAULT_DELIMITERS = ",|"


def split_conditions(
    col: Column | str,
    delimiters: str = DEFAULT_DELIMITERS,
    min_length: int = 3,
    lower: bool = True,
) -> Column:
    """Array of distinct cleaned names from a delimited text (empty for null or blank).

    Splits at every delimiter character, strips Unicode white space from each
    token, keeps tokens of at least ``min_length`` characters (measured before
    lower-casing), lower-cases them and keeps each name once.  Everything runs
    as built-in array expressions inside whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "[" + "".join("\\" + d for d in delimiters) + "]"
    tokens = F.transform(F.split(F.coalesce(c, F.lit("")), pattern), lambda t: strip_unicode(t))
    kept = F.filter(tokens, lambda t: F.length(t) >= F.lit(max(min_length, 1)))
    if lower:
        kept = F.transform(kept, lambda t: F.lower(t))
    return F.array_distinct(kept)
