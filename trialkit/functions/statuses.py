"""Registry status vocabularies and the soft mapping of rare statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loader's thirteen valid statuses.
LOADER_VALID_STATUSES = (
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ACTIVE_NOT_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "COMPLETED",
    "SUSPENDED",
    "TERMINATED",
    "WITHDRAWN",
    "UNKNOWN",
    "APPROVED_FOR_MARKETING",
    "WITHHELD",
    "TEMPORARILY_NOT_AVAILABLE",
    "NO_LONGER_AVAILABLE",
)

# The fourteen statuses the stored study table accepts (the loader's list plus AVAILABLE).
TABLE_ALLOWED_STATUSES = (
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ACTIVE_NOT_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "COMPLETED",
    "SUSPENDED",
    "TERMINATED",
    "WITHDRAWN",
    "UNKNOWN",
    "APPROVED_FOR_MARKETING",
    "WITHHELD",
    "AVAILABLE",
    "NO_LONGER_AVAILABLE",
    "TEMPORARILY_NOT_AVAILABLE",
)

# Rare statuses folded into nearby ones; matching is exact.
STATUS_MAPPING = {
    "ENROLLING_BY_INVITATION": "RECRUITING",
    "WITHHELD": "UNKNOWN",
    "TEMPORARILY_NOT_AVAILABLE": "SUSPENDED",
}


def map_status(col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Apply ``mapping`` by exact match; every other value, null included, is unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = STATUS_MAPPING if mapping is None else mapping
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst)))
    return c if expr is None else expr.otherwise(c)


def is_valid_status(col: Column | str, valid=LOADER_VALID_STATUSES) -> Column:
    """True when the value is exactly one of ``valid``; null values are not valid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(valid)), F.lit(False))
