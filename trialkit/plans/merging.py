"""Jobs that merge what belongs together: duplicate studies into masters, spelling variants into standard terms.

Both publish the merged table with the links that follow from it, as one snapshot.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.operators.lineage import checkpoint
from trialkit.operators.variants import variant_clusters
from trialkit.plans.loading import STUDY_COLUMNS, condition_dimension, kept_studies, study_condition_bridge
from trialkit.plans.profiles import VARIANT_MIN_LENGTH
from trialkit.sources.snapshots import new_snapshot_id, publish_snapshot, read_snapshot, write_counted
from trialkit.sources.tables import output_root, read_raw_records


def master_studies(kept: DataFrame) -> DataFrame:
    """One study for all that share title and organisation, with the others' keys and everyone's conditions.

    The master is the study with the most columns filled, then the earliest start
    date, then the smallest key.  A study without title or organisation stays alone.
    """
    filled = reduce(add, [F.col(c).isNotNull().cast("int") for c in STUDY_COLUMNS])
    alone = F.when(F.col("brief_title").isNull() | F.col("org_name").isNull(), F.col("study_key"))
    rank = F.struct((-filled).alias("rank"), F.col("start_date").isNull().alias("undated"), "start_date", "study_key", "overall_status")
    groups = (
        kept.select("brief_title", "org_name", alone.alias("alone"), "study_key", rank.alias("study"), split_conditions("conditions").alias("names"))
        .groupBy("brief_title", "org_name", "alone")
        .agg(F.min("study").alias("master"), F.collect_list("study_key").alias("keys"), F.flatten(F.collect_set("names")).alias("names"))
    )
    return groups.select(
        "master.study_key",
        "brief_title",
        "org_name",
        "master.overall_status",
        "master.start_date",
        F.array_sort(F.array_remove("keys", F.col("master.study_key"))).alias("merged_keys"),
        F.array_sort(F.array_distinct("names")).alias("conditions"),
    )


def publish_masters(kept: DataFrame, root: str) -> DataFrame:
    """Publish master studies with their conditions and links; return the masters."""
    spark, sid = kept.sparkSession, new_snapshot_id()
    stage = f"{root}/snapshots/{sid}/studies"
    write_counted(master_studies(kept), stage)
    pairs = spark.read.parquet(stage).select("study_key", F.explode("conditions").alias("condition_name"))
    dimension = checkpoint(condition_dimension(pairs))
    links = study_condition_bridge(pairs, dimension)
    publish_snapshot(spark, root, {"conditions": dimension, "study_conditions": links}, snapshot_id=sid, already_written=("studies",))
    return read_snapshot(spark, root, "studies", sid)


def publish_terms(kept: DataFrame, root: str) -> DataFrame:
    """Publish standard condition terms and the links from studies to them; return the terms.

    Of the spelling variants in a cluster, the name with the most studies is the
    term (then the smaller name).  A study with several variants counts once.
    """
    spark, sid = kept.sparkSession, new_snapshot_id()
    stage = f"{root}/snapshots/{sid}"
    completed = F.coalesce(F.col("overall_status") == "COMPLETED", F.lit(False)).alias("completed")
    pairs = checkpoint(kept.select("study_key", completed, F.explode(split_conditions("conditions")).alias("name")))
    names = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("studies"))
    clusters = checkpoint(variant_clusters(names, "name", VARIANT_MIN_LENGTH).join(names, "name").select("name", "cluster_name", "studies"))
    first = F.min(F.struct((-F.col("studies")).alias("rank"), "name"))["name"].alias("term")
    terms = checkpoint(clusters.groupBy("cluster_name").agg(first, F.collect_list("name").alias("names")))
    standard = terms.select("term", F.explode("names").alias("name"))
    write_counted(pairs.join(standard, "name").select("study_key", "term", "completed").distinct(), f"{stage}/study_terms")
    counts = (
        spark.read.parquet(f"{stage}/study_terms")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("number_of_studies"), F.count_if("completed").alias("completed"))
    )
    variants = F.array_sort(F.array_remove("names", F.col("term"))).alias("variants")
    dictionary = terms.select("term", variants).join(counts, "term")
    publish_snapshot(spark, root, {"terms": dictionary}, snapshot_id=sid, already_written=("study_terms",))
    return read_snapshot(spark, root, "terms", sid)


# ---------------------------------------------------------------- entry points


def merge_duplicate_studies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge loaded studies that share title and organisation, and move their condition links to the masters."""
    return publish_masters(kept_studies(read_raw_records(spark, tables_dir)), f"{output_root(spark)}/master_studies")


def condition_term_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard condition terms of a fresh load, their spelling variants and studies."""
    return publish_terms(kept_studies(read_raw_records(spark, tables_dir)), f"{output_root(spark)}/condition_terms")
