"""Approximate summaries in bounded memory.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch and sketches are unioned, so memory does not grow
with the data.  The most frequent conditions are counted exactly.
Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
with a fixed rank error, partially aggregated per group.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.plans.loading import kept_studies
from trialkit.plans.settings import REFERENCE_DATE
from trialkit.sources.tables import read_raw_records

# log2 of the HLL sketch's bucket count: 2^16 buckets, relative standard error about 0.4 %.
HLL_LG_K = 16
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(col: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_counts(kept: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct studies, organisations and condition names, in one pass over the load."""
    names = kept.select("study_key", "org_name", F.explode_outer(split_conditions("conditions")).alias("name"))
    sketch = names.agg(
        _distinct_estimate("study_key", lg_k).alias("studies"),
        _distinct_estimate("org_name", lg_k).alias("organizations"),
        _distinct_estimate("name", lg_k).alias("conditions"),
    )
    return sketch.unpivot([], ["studies", "organizations", "conditions"], "metric", "approx_value")


def approx_top_conditions(kept: DataFrame, top: int = 20) -> DataFrame:
    """The conditions with the most studies and their study counts.

    Names are distinct per study, so counting names counts studies.  Each task
    counts its own names first and can spill them to disk; sketches of a fixed
    size return too few names once the vocabulary outgrows them.
    """
    names = kept.select(F.explode(split_conditions("conditions")).alias("condition_name"))
    counts = names.groupBy("condition_name").agg(F.count(F.lit(1)).alias("approx_studies"))
    return counts.orderBy(F.desc("approx_studies"), "condition_name").limit(top)


def approx_days_since_start_quantiles(
    kept: DataFrame, as_of: datetime.date = REFERENCE_DATE, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per status: dated studies and approximate median and 90th percentile of days since start."""
    days = F.datediff(F.lit(as_of), F.col("start_date"))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        kept.where(F.col("start_date").isNotNull())
        .groupBy("overall_status")
        .agg(F.count(F.lit(1)).alias("dated_studies"), q.alias("q"))
        .select(
            "overall_status",
            "dated_studies",
            F.col("q")[0].cast("long").alias("p50_days"),
            F.col("q")[1].cast("long").alias("p90_days"),
        )
    )


# ---------------------------------------------------------------- entry points


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_studies(read_raw_records(spark, tables_dir))


def approx_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct studies, organisations and condition names of a fresh load."""
    return approx_distinct_counts(_kept(spark, tables_dir))


def approx_top_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty conditions with the most studies, from a frequent-items sketch."""
    return approx_top_conditions(_kept(spark, tables_dir))


def approx_days_since_start_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days since start per status."""
    return approx_days_since_start_quantiles(_kept(spark, tables_dir))
