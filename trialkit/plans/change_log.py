"""The history of the stored studies: what each merged extract created and changed.

Merging stores, extract by extract, the records that became a study's kept record.  A
study's changes are the differences between one such record and the one before it, so the
log needs no copies of whole tables.  Entries are appended and never rewritten; an extract
is logged once its entries are complete, so a stopped run is made up for by the next one.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.plans.incremental import APPLIED_LOG, apply_extracts, merge_root
from trialkit.plans.loading import STUDY_COLUMNS, conform_studies
from trialkit.sources.tables import literal_rows, read_if_present, read_table

# Folders with complete entries, and the last merged version in each.
CHANGE_LOG = "_logged_changes"
ENTRY = "extract_id bigint, study_key string, column_name string, old_value string, new_value string, changed_at timestamp, source_system string"


def study_changes(records: DataFrame) -> DataFrame:
    """Changes (version, extract_id, study_key, column_name, old_value, new_value) between a study's kept records.

    ``records`` holds a raw record per study and ``version`` that changed it.  The first one gives a
    row for ``study_key``; conditions count as a column with the names joined by ``|``.
    """
    versions = records.select("extract_id", "version").distinct()
    names = F.nullif(F.array_join(F.array_sort(split_conditions("conditions")), "|"), F.lit(""))
    values = {c: F.col(c).cast("string") for c in STUDY_COLUMNS if c != "study_key"} | {"conditions": names}
    now = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in values.items()])
    states = conform_studies(records).select("extract_id", "study_key", now.alias("now")).join(versions, "extract_id")
    before = F.lag("now").over(Window.partitionBy("study_key").orderBy("version"))
    compared = F.zip_with("before", "now", lambda old, new: F.struct(new["column_name"], old["value"].alias("old_value"), new["value"].alias("new_value")))
    created = F.array(F.struct(F.lit("study_key").alias("column_name"), F.lit(None).cast("string").alias("old_value"), F.col("study_key").alias("new_value")))
    changed = F.filter(compared, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    entries = states.withColumn("before", before).withColumn("entry", F.explode(F.when(F.col("before").isNull(), created).otherwise(changed)))
    return entries.select("version", "extract_id", "study_key", "entry.*")


def records_of_touched_studies(merged: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``merged`` whose study has a row in ``new``.

    A first merge touches every study, but compressed keys look small enough to Spark to be
    collected on the driver and sent to all executors; the hint has both sides shuffled instead.
    """
    return merged.join(new.select("study_key").hint("merge"), "study_key", "left_semi")


def log_changes(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Append the changes of merged extracts that are not logged yet, and return the whole log."""
    applied, logged = read_if_present(spark, f"{root}/{APPLIED_LOG}"), read_if_present(spark, f"{root}/{CHANGE_LOG}")
    # One row per extract and run: the schedule, not the data.
    steps = [] if applied is None else applied.collect()
    done = [] if logged is None else logged.collect()
    last, folders = max((r["version"] for r in done), default=0), [r["folder"] for r in done]
    # Extracts that were merged together share a folder.
    merged, new = ({r["folder"] for r in steps if r["version"] > v} for v in (0, last))
    if new:
        records = records_of_touched_studies(spark.read.parquet(*merged), spark.read.parquet(*new))
        changes = study_changes(records.join(applied.select("extract_id", "version"), "extract_id")).where(F.col("version") > last)
        origin = F.min(F.struct(F.col("received_at").alias("changed_at"), "source_system")).alias("origin")
        entries = changes.join(extracts.groupBy("extract_id").agg(origin), "extract_id").select("*", "origin.*")
        folders.append(f"{root}/changes/{uuid4().hex}")
        entries.drop("version", "origin").write.parquet(folders[-1])
        row = literal_rows(spark, [(max(r["version"] for r in steps), folders[-1])], [("version", "bigint"), ("folder", "string")])
        row.coalesce(1).write.mode("append").parquet(f"{root}/{CHANGE_LOG}")
    if not folders:
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).parquet(*folders)


def snapshot_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all extracts that are not merged yet, log what they changed and return the log."""
    root, extracts = merge_root(spark, tables_dir), read_table(spark, tables_dir, "extracts")
    apply_extracts(spark, read_table(spark, tables_dir, "trial_records"), extracts, root)
    return log_changes(spark, extracts, root)
