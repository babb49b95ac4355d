"""Consecutive row numbers in a global order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialkit.operators.lineage import checkpoint


def _range_count(df: DataFrame, requested: int | None) -> int:
    """Ranges to split into; ``spark.sql.shuffle.partitions`` unless requested."""
    return requested or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    index_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = start, start+1, ... following ``order_by`` ascending.

    The rows are range-partitioned on the order columns and checkpointed, so
    partition ``p`` holds only keys below those of partition ``p+1``.  Per
    partition row counts (one row per partition, a bounded broadcast) give each
    partition its offset; rows are then numbered inside their own partition.
    Equal order values must be interchangeable rows (their relative order is free);
    a row id breaks their ties, so a long run of equal values (copies of one
    record) is spread over several ranges instead of landing in one task.
    """
    n = _range_count(df, num_partitions)
    order = [*order_by, "_tie"]
    ranged = checkpoint(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + F.row_number().over(local) + F.lit(start - 1)).cast("long"))
        .drop("_part", "_offset", "_tie")
    )


def with_later_min(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = min of ``value_col`` over rows whose ``order_col`` is strictly greater.

    A distributed suffix scan: one row per distinct order value is
    range-partitioned and checkpointed; each partition's minimum (one row per
    partition, a bounded broadcast) covers the partitions after it, and a
    window inside the partition covers the rest.  The result is joined back on
    the order value.  Null when no later row exists.
    """
    per_value = df.where(F.col(order_col).isNotNull()).groupBy(order_col).agg(F.min(value_col).alias("_v"))
    n = _range_count(per_value, num_partitions)
    ranged = checkpoint(per_value.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()))
    part_min = ranged.groupBy("_part").agg(F.min("_v").alias("_pv"))
    after = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    later_parts = part_min.select("_part", F.min("_pv").over(after).alias("_after"))
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(1, Window.unboundedFollowing)
    suffix = (
        ranged.join(F.broadcast(later_parts), "_part")
        .select(order_col, F.least(F.min("_v").over(inside), F.col("_after")).alias(out_col))
    )
    return df.join(suffix, order_col, "left")
