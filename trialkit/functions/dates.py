"""Start-date parsing: lenient (month or year allowed) and strict (full dates only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialkit.functions.text import strip_unicode

_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
_YEAR = r"^[0-9]{4}$"


def strict_date(col: Column | str) -> Column:
    """A date only when the untrimmed text is exactly ``yyyy-MM-dd`` and a real day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_FULL), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_date(col: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` (a real day), ``yyyy-MM`` (its first day) or ``yyyy`` (1 January).

    Anything else - time parts, slashes, words, impossible days - is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_unicode(c)
    return (
        F.when(t.rlike(_FULL), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_MONTH), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(_YEAR), F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def last_possible_day(col: Column | str) -> Column:
    """The last day that a lenient date's text allows: a month's or year's last day, or the day itself."""
    c = F.col(col) if isinstance(col, str) else col
    day, length = lenient_date(c), F.length(strip_unicode(c))
    return F.when(length == 4, F.make_date(F.year(day), F.lit(12), F.lit(31))).when(length == 7, F.last_day(day)).otherwise(day)
