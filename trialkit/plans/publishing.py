"""Registry load jobs that write: validate, publish the three tables together, report.

One load materialises the kept records once (inside the new snapshot folder),
builds studies, conditions and links from that copy, checks the stored
tables' rules, and commits everything in one publish-log append.  Readers of
the registry folder see the previous complete snapshot until that append.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.statuses import LOADER_VALID_STATUSES, TABLE_ALLOWED_STATUSES, is_valid_status
from trialkit.operators.indexing import with_row_index
from trialkit.plans import analytics as A
from trialkit.plans.constraints import LENGTH_LIMITS
from trialkit.plans.csv_ingest import ingest_deliveries
from trialkit.plans.loading import (
    STUDY_COLUMNS,
    condition_dimension,
    kept_studies,
    study_condition_bridge,
    study_condition_pairs,
    unexpected_statuses,
)
from trialkit.plans.quality import quality_audit_report
from trialkit.sources.export import export_csv
from trialkit.sources.files import append_table
from trialkit.sources.snapshots import new_snapshot_id, publish_snapshot, read_snapshot, write_counted
from trialkit.sources.tables import literal_rows, null_raw_tokens, output_root, read_raw_records, read_table

log = logging.getLogger(__name__)

REQUIRED_STUDY_COLUMNS = ("brief_title", "org_name", "overall_status", "study_type")


class LoadRejected(RuntimeError):
    """The new tables break the stored tables' rules; nothing was published."""


def rule_violations(studies: DataFrame) -> DataFrame:
    """Violations per rule and column (not null, allowed status, column width), in one pass."""
    status = F.col("overall_status")
    checks = [("not_null", c, F.col(c).isNull()) for c in REQUIRED_STUDY_COLUMNS]
    checks.append(("status_domain", "overall_status", status.isNotNull() & ~status.isin(list(TABLE_ALLOWED_STATUSES))))
    checks += [("length", c, F.length(c) > n) for c, n in LENGTH_LIMITS]
    counts = studies.agg(*[F.count_if(cond).alias(f"{rule}:{col}") for rule, col, cond in checks])
    names = [f"{rule}:{col}" for rule, col, _ in checks]
    long = counts.unpivot([], names, "check", "violations")
    return long.select(
        F.split("check", ":")[0].alias("rule"), F.split("check", ":")[1].alias("column_name"), "violations"
    )


def load_and_publish(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    include_org: bool = True,
    date_mode: str = "lenient",
    strict_status: bool = False,
    enforce_rules: bool = False,
    loaded_at: datetime.datetime | None = None,
) -> tuple[str, dict[str, int]]:
    """Run a registry load from raw records (missing spellings null) and publish it.

    Returns the snapshot id and the row count of each published table.  With
    ``enforce_rules`` a load whose studies break a rule raises ``LoadRejected``
    before anything is published; otherwise the violations are published with
    the tables as the ``validation`` table.
    """
    sid = new_snapshot_id()
    stage = f"{root}/snapshots/{sid}"
    loaded_at = loaded_at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    read_obs = Observation()
    counted_raw = raw.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))

    kept_all_count = write_counted(
        kept_studies(counted_raw, include_org=include_org, date_mode=date_mode), f"{stage}/kept_records"
    )
    rows_read = int(read_obs.get["rows_read"])
    kept = spark.read.parquet(f"{stage}/kept_records")
    dropped = 0
    if strict_status:
        valid = is_valid_status("overall_status", LOADER_VALID_STATUSES)
        dropped = kept.where(~valid).count()
        kept = kept.where(valid)

    studies = kept.select(*STUDY_COLUMNS)
    rule_violations(studies).write.parquet(f"{stage}/validation")
    violations = spark.read.parquet(f"{stage}/validation")
    broken = violations.agg(F.sum("violations")).first()[0] or 0
    if enforce_rules and broken:
        raise LoadRejected(f"{broken} rule violations; snapshot {sid} not published")

    pairs = study_condition_pairs(kept)
    dimension = condition_dimension(pairs)
    stamp = F.lit(loaded_at).cast("timestamp_ntz").alias("created_at")
    report = literal_rows(
        spark,
        [("rows_read", rows_read), ("studies_kept", kept_all_count - dropped), ("studies_dropped", dropped)],
        [("metric", "string"), ("value", "bigint")],
    )
    sid, counts = publish_snapshot(
        spark,
        root,
        {
            "studies": studies.select("*", F.lit(None).cast("int").alias("enrollment"), stamp),
            "conditions": dimension.select("*", stamp),
            "study_conditions": study_condition_bridge(pairs, dimension),
            "unexpected_statuses": unexpected_statuses(studies),
            "load_report": report,
        },
        snapshot_id=sid,
        already_written=("validation",),
    )
    log.info("read %d rows, kept %d studies (%d dropped), published snapshot %s", rows_read, counts["studies"], dropped, sid)
    if counts["unexpected_statuses"]:
        log.warning("%d unexpected statuses, listed in table unexpected_statuses of snapshot %s", counts["unexpected_statuses"], sid)
    return sid, counts


def _published_studies(spark: SparkSession, root: str, sid: str) -> DataFrame:
    return read_snapshot(spark, root, "studies", sid).select(*STUDY_COLUMNS)


# ---------------------------------------------------------------- entry points


def registry_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, validate and publish the registry tables; return the published studies."""
    root = f"{output_root(spark)}/registry"
    sid, _ = load_and_publish(spark, read_raw_records(spark, tables_dir), root)
    return _published_studies(spark, root, sid)


def registry_load_original_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load with the original loader's keys (blank organisation slot) and full dates only."""
    root = f"{output_root(spark)}/registry_original_keys"
    sid, _ = load_and_publish(spark, read_raw_records(spark, tables_dir), root, include_org=False, date_mode="strict")
    return _published_studies(spark, root, sid)


def registry_load_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load that drops studies whose mapped status is not a valid loader status."""
    root = f"{output_root(spark)}/registry_valid_status"
    sid, _ = load_and_publish(spark, read_raw_records(spark, tables_dir), root, strict_status=True)
    return _published_studies(spark, root, sid)


def full_refresh_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three tables from all raw rows as one new snapshot; return their row counts."""
    root = f"{output_root(spark)}/registry"
    sid, counts = load_and_publish(spark, read_raw_records(spark, tables_dir), root)
    published = spark.read.parquet(f"{root}/_publish_log").where(F.col("snapshot_id") == sid)
    return published.where(F.col("table_name").isin("studies", "conditions", "study_conditions")).select(
        "table_name", "row_count"
    )


ANALYTICS = {
    "trials_by_type_phase": lambda s, c, l: A.trials_by_type_phase(s),
    "top_conditions": lambda s, c, l: A.top_conditions(s, c, l),
    "status_distribution": lambda s, c, l: A.status_distribution(s),
    "trials_by_year": lambda s, c, l: A.trials_by_year(s),
    "top_organizations": lambda s, c, l: A.top_organizations(s, l),
    "conditions_histogram": lambda s, c, l: A.conditions_histogram(s, l),
    "oldest_studies": lambda s, c, l: A.oldest_studies(s, l),
    "field_completeness": lambda s, c, l: A.field_completeness(s),
    "executive_summary": lambda s, c, l: A.executive_summary(s, c, l),
    "studies_with_conditions": lambda s, c, l: A.studies_with_conditions(s, c, l),
}


def export_analytics(spark: SparkSession, studies: DataFrame, conditions: DataFrame, links: DataFrame, out_dir: str) -> DataFrame:
    """Run every analytics query and export each as a headed CSV folder; return rows written per query."""
    written = [(name, export_csv(q(studies, conditions, links), f"{out_dir}/{name}")) for name, q in ANALYTICS.items()]
    return literal_rows(spark, written, [("query_name", "string"), ("row_count", "bigint")])


def analytics_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ten analytics queries on the stored tables and export each as a headed CSV folder."""
    return export_analytics(spark, *A.stored_tables(spark, tables_dir), out_dir=f"{output_root(spark)}/analytics_export")


def csv_registry_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load uploaded CSV files into the three registry tables; return the studies and the records they come from."""
    root = f"{output_root(spark)}/registry_csv"
    delivered = ingest_deliveries(spark, read_table(spark, tables_dir, "csv_files"), f"{root}/deliveries")
    # Source order: file by file, record by record.
    raw = delivered.withColumn("record_id", F.struct("file_id", "record_no"))
    sid, _ = load_and_publish(spark, null_raw_tokens(raw), root)
    kept = read_snapshot(spark, root, "kept_records", sid)
    return kept.select(*STUDY_COLUMNS, "record_id.file_id", "record_id.record_no")


def refresh_audit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the registry, audit the tables just published and summarise them."""
    root = f"{output_root(spark)}/registry"
    sid, _ = load_and_publish(spark, read_raw_records(spark, tables_dir), root)
    tables = [read_snapshot(spark, root, name, sid) for name in ("studies", "conditions", "study_conditions")]
    audit = quality_audit_report(spark, *tables, out_dir=f"{root}/audits/{sid}")
    export_analytics(spark, *tables, out_dir=f"{root}/analytics/{sid}")
    audited = audit.select(F.lit("audit").alias("section"), F.col("check_name").alias("name"), F.col("metric").alias("value"), "passed")
    summary = A.executive_summary(*tables).select(
        F.lit("summary").alias("section"), F.col("metric").alias("name"), F.col("value").cast("long"), F.lit(None).cast("boolean").alias("passed")
    )
    return audited.unionByName(summary)


def append_new_conditions(names: DataFrame, table: str) -> DataFrame:
    """Append names (``condition_name``) that ``table`` lacks, numbered on from its greatest id; return the table read back."""
    stored = names.sparkSession.read.parquet(table)
    new = names.distinct().join(stored, "condition_name", "left_anti")
    greatest = stored.agg(F.max("condition_id")).first()[0] or 0
    numbered = with_row_index(new, ["condition_name"], "condition_id", start=greatest + 1)
    return append_table(numbered.select("condition_id", "condition_name", F.lit(True).alias("appended")), table)


def table_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the load's new condition names to a copy of the stored conditions and read all rows back."""
    table = f"{output_root(spark)}/condition_append/{new_snapshot_id()}"
    stored = read_table(spark, tables_dir, "legacy_conditions")
    stored.select("condition_id", "condition_name", F.lit(False).alias("appended")).write.parquet(table)
    loaded = study_condition_pairs(kept_studies(read_raw_records(spark, tables_dir)))
    return append_new_conditions(loaded.select("condition_name"), table)
