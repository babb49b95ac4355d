"""Text helpers: null tokens, Unicode stripping, header normalisation, folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw registry text that means "no value" (pandas' usual missing-value spellings).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Missing-value spellings recognised in uploaded CSV files.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Unicode white space, plus the separator controls that Python's str.strip also removes.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def null_tokens_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text is exactly one of ``tokens`` (case-sensitive, untrimmed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (tabs and no-break spaces included) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def normalize_header(col: Column | str) -> Column:
    """Strip, lower-case and turn each character outside [a-z0-9_] into ``_``."""
    return F.regexp_replace(F.lower(strip_unicode(col)), r"[^a-z0-9_]", "_")


def fold_alnum(col: Column | str) -> Column:
    """Lower-case and drop every character that is not a Unicode letter or digit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


def digits_of(col: Column | str) -> Column:
    """The decimal digits of a text, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\p{Nd}]", "")
