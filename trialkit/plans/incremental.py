"""Merging registry extracts into the stored tables in the order in which they arrived.

Extracts are applied by ``received_at``, then ``extract_id``, each to the state
that the ones before it left.  The state is a log of winners: an extract adds only
the records that found a study or come before its known record in source order.
The smallest ``record_id`` of a study's winners is its record, so a late extract
with an earlier record replaces the study's columns, conditions and links, and
applying an extract again changes nothing.

All extracts that wait are applied in one pass: for every study, their records are
compared in order with the smallest record so far, so the work grows with the rows
and not with the number of extracts.  The pass then commits one row for each of them
in the applied-extracts log.  A restart, or a later run with new extracts, reads the
log and goes on with the extracts that are not in it.
"""

from __future__ import annotations

import hashlib
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.operators.dedup import keep_first
from trialkit.plans.loading import (
    STUDY_COLUMNS,
    condition_dimension,
    conform_studies,
    fingerprint,
    study_condition_bridge,
    study_condition_pairs,
)
from trialkit.sources.snapshots import write_counted
from trialkit.sources.tables import literal_rows, null_raw_tokens, output_root, read_if_present, read_table

log = logging.getLogger(__name__)

APPLIED_LOG = "_applied_extracts"
COMPACTED_LOG = "_compacted_winners"
# Complete sets of tables: a version is in this log once all three are written.
STATE_LOG = "_states"
# Winners are merged into one folder, a row per study, when they lie in more folders than this.
MOST_FOLDERS = 10


def current_winners(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The kept record of every study over all winners written so far."""
    return keep_first(spark.read.parquet(*folders), "study_key", "record_id")


def new_winners(incoming: DataFrame, current: DataFrame | None) -> DataFrame:
    """Records of ``incoming`` that an extract, by its ``version``, made the known record of their study.

    These found the study or come before its record in ``current`` and in all earlier versions.
    """
    first = keep_first(fingerprint(incoming), ["study_key", "version"], "record_id")
    earlier = Window.partitionBy("study_key").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    known = F.min("record_id").over(earlier)
    if current is not None:
        first = first.join(current.select("study_key", F.col("record_id").alias("stored_id")), "study_key", "left")
        known = F.least(known, "stored_id")
    return first.withColumn("known_id", known).where("known_id is null or record_id < known_id").drop("known_id", "stored_id")


def waiting_extracts(extracts: DataFrame, applied: DataFrame | None, version: int) -> DataFrame:
    """Extracts (``extract_id``) that are not applied yet, with the ``version`` of the state that each leads to."""
    arrived = extracts.groupBy("extract_id").agg(F.min(F.struct("received_at", "extract_id")).alias("arrived"))
    if applied is not None:
        arrived = arrived.join(applied, arrived["extract_id"].eqNullSafe(applied["extract_id"]), "left_anti")
    # One row an extract: this is the schedule, not the data.
    place = F.row_number().over(Window.orderBy("arrived"))
    return arrived.select("extract_id", (place + version).cast("bigint").alias("version"))


def compact_winners(spark: SparkSession, folders: list[str], version: int, root: str) -> str:
    """Write the kept record of every study up to ``version`` to a folder of its own and log it."""
    folder = f"{root}/winners/{uuid4().hex}"
    current_winners(spark, folders).write.parquet(folder)
    row = literal_rows(spark, [(version, folder)], [("version", "bigint"), ("folder", "string")])
    row.coalesce(1).write.mode("append").parquet(f"{root}/{COMPACTED_LOG}")
    return folder


def apply_extracts(spark: SparkSession, raw: DataFrame, extracts: DataFrame, root: str) -> int:
    """Apply every extract not yet applied, write the tables of the new state and return its version."""
    applied = read_if_present(spark, f"{root}/{APPLIED_LOG}")
    passes = [] if applied is None else applied.groupBy("folder").agg(F.max("version").alias("version")).collect()
    compacted = read_if_present(spark, f"{root}/{COMPACTED_LOG}")
    base = None if compacted is None else compacted.orderBy(F.desc("version")).first()
    folders = [base["folder"]] if base else []
    folders += [r["folder"] for r in passes if not base or r["version"] > base["version"]]
    version = max((r["version"] for r in passes), default=0)
    schedule = f"{root}/schedules/{uuid4().hex}"
    waiting = write_counted(waiting_extracts(extracts, applied, version), schedule)
    if waiting:
        pending = spark.read.parquet(schedule)
        current = current_winners(spark, folders) if folders else None
        folder = f"{root}/winners/{uuid4().hex}"
        new_winners(null_raw_tokens(raw).join(pending, "extract_id"), current).drop("version").write.parquet(folder)
        rows = pending.withColumns({"folder": F.lit(folder), "applied_at": F.current_timestamp()})
        rows.coalesce(1).write.mode("append").parquet(f"{root}/{APPLIED_LOG}")
        version += waiting
        folders.append(folder)
        if len(folders) > MOST_FOLDERS:
            folders = [compact_winners(spark, folders, version, root)]
        log.info("applied %d extracts up to state version %d", waiting, version)
    if version and state_folder(spark, root, version) is None:
        folder = f"{root}/state/{uuid4().hex}"
        write_state(current_winners(spark, folders), folder)
        row = literal_rows(spark, [(version, folder)], [("version", "bigint"), ("folder", "string")])
        row.coalesce(1).write.mode("append").parquet(f"{root}/{STATE_LOG}")
    return version


def state_folder(spark: SparkSession, root: str, version: int) -> str | None:
    """Where the tables of ``version`` are, or None if they aren't complete."""
    states = read_if_present(spark, f"{root}/{STATE_LOG}")
    row = None if states is None else states.where(F.col("version") == version).first()
    return row and row["folder"]


def write_state(winners: DataFrame, folder: str) -> None:
    """Write the study, condition and link tables of the kept records."""
    kept = conform_studies(winners)
    kept.select(*STUDY_COLUMNS).write.parquet(f"{folder}/studies")
    pairs = study_condition_pairs(kept)
    condition_dimension(pairs).write.parquet(f"{folder}/conditions")
    dimension = winners.sparkSession.read.parquet(f"{folder}/conditions")
    study_condition_bridge(pairs, dimension).write.parquet(f"{folder}/study_conditions")


def merged_studies(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{state_folder(spark, root, version)}/studies").select(*STUDY_COLUMNS)


def merge_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the merged state of the extracts in ``tables_dir`` is kept."""
    return f"{output_root(spark)}/incremental/{hashlib.md5(tables_dir.encode('utf-8')).hexdigest()[:12]}"


def incremental_extract_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all extracts that are not merged yet, in the order of their arrival; return the current studies."""
    root = merge_root(spark, tables_dir)
    version = apply_extracts(
        spark, read_table(spark, tables_dir, "trial_records"), read_table(spark, tables_dir, "extracts"), root
    )
    if version == 0:
        return literal_rows(spark, [], [(c, "date" if c == "start_date" else "string") for c in STUDY_COLUMNS])
    return merged_studies(spark, root, version)
