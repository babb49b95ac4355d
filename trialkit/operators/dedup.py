"""Keep-first deduplication: one row per key, the one that came first in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    Each column is a ``min_by`` of its own, so columns that later steps do not
    use are neither read nor shuffled, and each task reduces its own rows before
    the shuffle: a key holding a large share of the rows costs one partial row
    per task, never one oversized group.  ``order`` must not be null, and rows
    tied on it must be identical (retransmitted copies).
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest])
