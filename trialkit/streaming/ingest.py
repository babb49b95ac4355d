"""Continuous registry ingestion with Structured Streaming.

Raw registry rows arrive as a stream.  The winning record of each study key
(smallest ``record_id`` seen so far) is kept by a streaming aggregation whose
state lives in the state store and is checkpointed with the query, so a
restart resumes from the last committed micro-batch.  No watermark is set:
every row counts however late it arrives.

Each micro-batch emits only the keys whose winner changed (update mode).
``foreachBatch`` writes those changes to a per-batch folder
(``.../batch_id=N``, overwritten on replay, so replays are idempotent), and
derives retractions from the previous winners of the same keys.  Current
tables are views over these logs, computed with the batch operators of the
load.

Three jobs share this machinery:

* registry ingest - the study table (plus conditions and links) kept current;
* unexpected status counts - +1/-1 deltas as studies' winning records change;
* per-export quality counts - streaming aggregates over de-duplicated records,
  plus winner deltas per export for repeated keys.
"""

from __future__ import annotations

import hashlib
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.statuses import LOADER_VALID_STATUSES, is_valid_status, map_status
from trialkit.operators.dedup import keep_first
from trialkit.plans.loading import (
    STUDY_COLUMNS,
    condition_dimension,
    conform_studies,
    fingerprint,
    study_condition_bridge,
)
from trialkit.plans.records import record_flags
from trialkit.sources.tables import literal_rows, null_raw_tokens, output_root, read_table, table_path, read_if_present

log = logging.getLogger(__name__)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table's files (schema taken from the table).

    The last character of the path is written as a character class: that makes
    the path a glob, which the file source accepts whether the table is a
    single Parquet file or a folder of them.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(stream: DataFrame, checkpoint: str, on_batch, mode: str = "update") -> None:
    """Process everything available, micro-batch by micro-batch, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_path(root: str, log_name: str, batch_id: int) -> str:
    return f"{root}/{log_name}/batch_id={batch_id}"


def _read_log(spark: SparkSession, root: str, log_name: str, before: int | None = None) -> DataFrame | None:
    df = read_if_present(spark, f"{root}/{log_name}")
    return df if df is None or before is None else df.where(F.col("batch_id") < before)


def winner_stream(raw_stream: DataFrame, *columns: str) -> DataFrame:
    """Per study key, the raw record with the smallest record_id so far (update mode).

    State and logs hold the given ``columns`` of a record, or all if none are given.
    """
    keyed = fingerprint(null_raw_tokens(raw_stream))
    kept = keyed.select("study_key", "record_id", *columns) if columns else keyed
    return keep_first(kept, "study_key", "record_id")


# Every this many micro-batches the winners log is compacted to one row per key.
COMPACT_EVERY = 10


def _newest_compaction(spark: SparkSession, root: str, before: int | None) -> tuple[int, str] | None:
    """Last batch and folder of the newest complete compaction of batches before ``before`` (of all when None)."""
    compacted = read_if_present(spark, f"{root}/_compactions")
    if compacted is None:
        return None
    if before is not None:
        compacted = compacted.where(F.col("upto") < before)
    row = compacted.orderBy(F.desc("upto")).first()
    return row and (row["upto"], row["folder"])


def _winners_before(spark: SparkSession, root: str, before: int | None) -> DataFrame | None:
    """All winner rows of batches before ``before``: newest compaction plus later log batches."""
    compaction = _newest_compaction(spark, root, before)
    log_rows = _read_log(spark, root, "winners", before=before)
    if log_rows is not None and compaction:
        log_rows = log_rows.where(F.col("batch_id") > compaction[0])
    parts = []
    if compaction:
        parts.append(spark.read.parquet(compaction[1]))
    if log_rows is not None:
        parts.append(log_rows.drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _previous_winners(spark: SparkSession, root: str, batch_id: int, keys: DataFrame) -> DataFrame | None:
    earlier = _winners_before(spark, root, batch_id)
    if earlier is None:
        return None
    touched = earlier.join(keys, "study_key", "left_semi")
    return keep_first(touched, "study_key", "record_id")


def _record_winners(
    spark: SparkSession, root: str, batch_df: DataFrame, batch_id: int, compact_every: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Write this batch's new winners; return them (read back) and the winners they replace.

    The stream also reports studies of which only later records came; their winner
    stays, so they are left out.  Every ``compact_every`` batches the winners up to this
    batch are compacted to one row per key, so later lookups read that plus the
    batches after it, not the whole history.  A compaction counts once it is logged.
    """
    compact_every = COMPACT_EVERY if compact_every is None else compact_every
    path = _batch_path(root, "winners", batch_id)
    offered = batch_df.persist()
    known = _previous_winners(spark, root, batch_id, offered.select("study_key"))
    won = offered
    if known is not None:
        known = known.select("study_key", F.col("record_id").alias("known_id"))
        won = offered.join(known, "study_key", "left").where("known_id is null or record_id < known_id").drop("known_id")
    won.write.mode("overwrite").parquet(path)
    offered.unpersist()
    new = spark.read.schema(batch_df.schema).parquet(path)
    previous = _previous_winners(spark, root, batch_id, new.select("study_key"))
    if compact_every and (batch_id + 1) % compact_every == 0:
        everything = _winners_before(spark, root, batch_id + 1)
        folder = f"{root}/compacted/{uuid4().hex}"
        keep_first(everything, "study_key", "record_id").write.parquet(folder)
        row = literal_rows(spark, [(batch_id, folder)], [("upto", "bigint"), ("folder", "string")])
        row.coalesce(1).write.mode("append").parquet(f"{root}/_compactions")
    return new, previous


def current_winners(spark: SparkSession, root: str) -> DataFrame | None:
    """The winning raw record of every study key, from the compacted and logged winners."""
    rows = _winners_before(spark, root, None)
    return None if rows is None else keep_first(rows, "study_key", "record_id")


# ------------------------------------------------------------ registry ingest


def ingest_registry(spark: SparkSession, raw_stream: DataFrame, root: str) -> None:
    """Keep the study winners, and their condition names, current under ``root``."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        new, _ = _record_winners(spark, root, batch_df, batch_id)
        names = new.select("study_key", "record_id", F.explode(split_conditions("conditions")).alias("condition_name"))
        names.write.mode("overwrite").parquet(_batch_path(root, "condition_names", batch_id))
        log.info("batch %d: %d studies changed their winning record", batch_id, new.count())

    _run(winner_stream(raw_stream), f"{root}/_checkpoint", on_batch)


def _empty(spark: SparkSession, columns: list[tuple[str, str]]) -> DataFrame:
    return literal_rows(spark, [], columns)


_STUDY_TYPES = [(c, "date" if c == "start_date" else "string") for c in STUDY_COLUMNS]


def ingested_studies(spark: SparkSession, root: str) -> DataFrame:
    """Current studies of a streamed registry (empty before any row arrived)."""
    winners = current_winners(spark, root)
    if winners is None:
        return _empty(spark, _STUDY_TYPES)
    return conform_studies(winners).select(*STUDY_COLUMNS)


def ingested_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Current studies, conditions and links of a streamed registry."""
    winners = current_winners(spark, root)
    if winners is None:
        return {
            "studies": _empty(spark, _STUDY_TYPES),
            "conditions": _empty(spark, [("condition_id", "bigint"), ("condition_name", "string")]),
            "study_conditions": _empty(spark, [("study_key", "string"), ("condition_id", "bigint")]),
        }
    names = _read_log(spark, root, "condition_names")
    pairs = names.join(winners.select("study_key", "record_id"), ["study_key", "record_id"], "left_semi").select(
        "study_key", "condition_name"
    ).distinct()
    dimension = condition_dimension(pairs)
    return {
        "studies": ingested_studies(spark, root),
        "conditions": dimension,
        "study_conditions": study_condition_bridge(pairs, dimension),
    }


# ---------------------------------------------------- unexpected status counts


def count_unexpected_statuses(spark: SparkSession, raw_stream: DataFrame, root: str) -> None:
    """Maintain +1/-1 deltas of studies per mapped status as winning records change."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        new, previous = _record_winners(spark, root, batch_df, batch_id)
        deltas = new.select(map_status("overall_status").alias("overall_status"), F.lit(1).alias("delta"))
        if previous is not None:
            deltas = deltas.unionByName(
                previous.select(map_status("overall_status").alias("overall_status"), F.lit(-1).alias("delta"))
            )
        deltas.groupBy("overall_status").agg(F.sum("delta").alias("delta")).write.mode("overwrite").parquet(
            _batch_path(root, "status_deltas", batch_id)
        )

    _run(winner_stream(raw_stream, "overall_status"), f"{root}/_checkpoint", on_batch)


def unexpected_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current studies per unexpected mapped status, from the delta log."""
    deltas = _read_log(spark, root, "status_deltas")
    if deltas is None:
        return _empty(spark, [("overall_status", "string"), ("number_of_studies", "bigint")])
    return (
        deltas.groupBy("overall_status")
        .agg(F.sum("delta").alias("number_of_studies"))
        .where(~is_valid_status("overall_status", LOADER_VALID_STATUSES) & (F.col("number_of_studies") > 0))
    )


# --------------------------------------------------------- per-export quality


def track_extract_quality(spark: SparkSession, raw_stream: DataFrame, root: str) -> None:
    """Two queries: per-export counts over distinct records, and per-export winner deltas."""
    flags = record_flags(null_raw_tokens(raw_stream.dropDuplicates(["record_id"])))
    counts = flags.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_date").alias("null_dates"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("unexpected_status").alias("unexpected_statuses"),
        F.count_if("no_conditions").alias("no_conditions"),
    )

    def on_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(_batch_path(root, "extract_counts", batch_id))

    def on_winners(batch_df: DataFrame, batch_id: int) -> None:
        new, previous = _record_winners(spark, root, batch_df, batch_id)
        deltas = new.select("extract_id", F.lit(1).alias("delta"))
        if previous is not None:
            deltas = deltas.unionByName(previous.select("extract_id", F.lit(-1).alias("delta")))
        deltas.groupBy("extract_id").agg(F.sum("delta").alias("delta")).write.mode("overwrite").parquet(
            _batch_path(root, "winner_deltas", batch_id)
        )

    _run(counts, f"{root}/_checkpoint_counts", on_counts)
    _run(winner_stream(raw_stream, "extract_id"), f"{root}/_checkpoint_winners", on_winners)


def extract_quality_counts(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Current per-export quality counts; repeated keys = records minus keys the export wins."""
    zero = F.lit(0).cast("long")
    counts = _read_log(spark, root, "extract_counts")
    if counts is None:
        counts = _empty(
            spark,
            [("extract_id", "bigint"), ("rows", "bigint"), ("null_dates", "bigint"), ("bad_dates", "bigint"),
             ("unexpected_statuses", "bigint"), ("no_conditions", "bigint"), ("batch_id", "int")],
        )
    latest = counts.groupBy("extract_id").agg(
        F.max_by(F.struct("rows", "null_dates", "bad_dates", "unexpected_statuses", "no_conditions"), "batch_id").alias("c")
    ).select("extract_id", "c.*")
    deltas = _read_log(spark, root, "winner_deltas")
    if deltas is None:
        deltas = _empty(spark, [("extract_id", "bigint"), ("delta", "bigint")])
    wins = deltas.groupBy("extract_id").agg(F.sum("delta").alias("wins"))
    return (
        extracts.select("extract_id")
        .join(latest, "extract_id", "left")
        .join(wins, "extract_id", "left")
        .select(
            "extract_id",
            *[F.coalesce(c, zero).alias(c) for c in ("rows", "null_dates", "bad_dates", "unexpected_statuses", "no_conditions")],
            (F.coalesce("rows", zero) - F.coalesce("wins", zero)).alias("repeated_keys"),
        )
    )


# ---------------------------------------------------------------- entry points


def _stream_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """One state folder per job and input: rerunning resumes from its checkpoint."""
    tag = hashlib.md5(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/streaming/{job}/{tag}"


def streaming_registry_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw rows into the deduplicated study table; return its current state."""
    root = _stream_root(spark, "registry_ingest", tables_dir)
    ingest_registry(spark, stream_table(spark, tables_dir, "trial_records"), root)
    return ingested_studies(spark, root)


def streaming_unexpected_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw rows and keep studies per unexpected status current, with retractions."""
    root = _stream_root(spark, "status_counts", tables_dir)
    count_unexpected_statuses(spark, stream_table(spark, tables_dir, "trial_records"), root)
    return unexpected_status_counts(spark, root)


def streaming_extract_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw rows and keep per-export quality counts current."""
    root = _stream_root(spark, "quality_counts", tables_dir)
    track_extract_quality(spark, stream_table(spark, tables_dir, "trial_records"), root)
    return extract_quality_counts(spark, read_table(spark, tables_dir, "extracts"), root)
