"""Exporting query results as headed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialkit.sources.snapshots import write_counted


# Spark's CSV writer trims values unless told not to.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header line, replacing an earlier export; return rows written."""
    return write_counted(df, path, mode="overwrite", fmt="csv", header="true", escape='"', **KEEP_SPACES)
