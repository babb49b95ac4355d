"""Record-level jobs over the raw registry rows and the export manifest.

Fingerprints, date parsing, status mapping, header normalisation, the
manifest check, per-export quality counts and the quarantine of records that
would break the stored tables' rules.  Each works on distinct record ids:
retransmitted copies share an id and are identical, so one is kept per id by a
partially aggregated de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.dates import lenient_date, strict_date
from trialkit.functions.keys import study_key
from trialkit.functions.statuses import LOADER_VALID_STATUSES, TABLE_ALLOWED_STATUSES, is_valid_status, map_status
from trialkit.functions.text import normalize_header, null_tokens_to_null, strip_unicode
from trialkit.operators.indexing import with_later_min
from trialkit.plans.sql_rules import (
    ALLOWED_STATUSES_SQL,
    NULL_TOKENS_SQL,
    RAW_NULLED_SQL,
    VALID_STATUSES_SQL,
    key_sql,
    lenient_date_sql,
    map_status_sql,
    strict_date_sql,
    strip_sql,
)
from trialkit.sources.tables import RAW_TEXT_COLUMNS, null_raw_tokens, output_root, read_table

# Normalised export headers and the study columns they fill.
HEADER_TARGETS = {
    "organization_full_name": "org_name",
    "organization_class": "org_class",
    "phases": "phase",
    "brief_title": "brief_title",
    "full_title": "full_title",
    "responsible_party": "responsible_party",
    "overall_status": "overall_status",
    "study_type": "study_type",
    "phase": "phase",
    "start_date": "start_date",
    "standard_age": "standard_age",
    "primary_purpose": "primary_purpose",
    "conditions": "conditions",
}

# Study columns an export is expected to deliver.
EXPECTED_COLUMNS = (
    "org_name",
    "org_class",
    "brief_title",
    "full_title",
    "responsible_party",
    "overall_status",
    "study_type",
    "phase",
    "start_date",
    "standard_age",
    "primary_purpose",
    "conditions",
)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record id (copies of a record are identical)."""
    return raw.dropDuplicates(["record_id"])


def record_keys(records: DataFrame, include_org: bool = True) -> DataFrame:
    """``(record_id, study_key)`` for records whose missing spellings are already null."""
    org = "organization_full_name" if include_org else None
    return records.select("record_id", study_key(organization=org).alias("study_key"))


def parse_dates(raw: DataFrame) -> DataFrame:
    """Each record's raw start date with its lenient and strict parses."""
    value = null_tokens_to_null(F.col("start_date"))
    return raw.select(
        "record_id",
        F.col("start_date").alias("raw"),
        lenient_date(value).alias("lenient_date"),
        strict_date(value).alias("strict_date"),
    )


def map_statuses(raw: DataFrame) -> DataFrame:
    """Each record's raw status with the rare statuses mapped to nearby ones."""
    return raw.select(
        "record_id",
        F.col("overall_status").alias("raw_status"),
        map_status(null_tokens_to_null(F.col("overall_status"))).alias("mapped_status"),
    )


def _target_of(normalized: Column) -> Column:
    expr = None
    for header, target in HEADER_TARGETS.items():
        expr = F.when(normalized == header, F.lit(target)) if expr is None else expr.when(normalized == header, F.lit(target))
    return expr


def normalize_headers(extracts: DataFrame) -> DataFrame:
    """One row per export and header position: raw, normalised and the study column it fills."""
    exploded = extracts.select("extract_id", F.posexplode("header_names").alias("pos", "raw_header"))
    normalized = normalize_header("raw_header")
    return exploded.select(
        "extract_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        normalized.alias("normalized"),
        _target_of(normalized).alias("target_column"),
    )


def manifest_check(extracts: DataFrame, raw: DataFrame) -> DataFrame:
    """Each export against its manifest: row counts, missing columns, unmapped headers, late arrival."""
    actual = raw.groupBy("extract_id").agg(F.count_distinct("record_id").alias("actual_rows"))
    targets = F.transform("header_names", lambda h: _target_of(normalize_header(h)))
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    checked = extracts.select(
        "extract_id",
        "declared_rows",
        "snapshot_date",
        "received_at",
        F.array_sort(F.array_except(expected, F.coalesce(targets, F.array().cast("array<string>")))).alias(
            "missing_columns"
        ),
        F.size(F.filter(targets, lambda t: t.isNull())).cast("int").alias("unmapped_headers"),
    )
    checked = with_later_min(checked, "snapshot_date", "received_at", "_later_received")
    return checked.join(actual, "extract_id", "left").select(
        "extract_id",
        "declared_rows",
        F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"),
        (F.col("declared_rows") == F.coalesce("actual_rows", F.lit(0))).alias("rows_match"),
        "missing_columns",
        "unmapped_headers",
        F.coalesce(F.col("_later_received") < F.col("received_at"), F.lit(False)).alias("is_late"),
    )


def record_flags(records: DataFrame) -> DataFrame:
    """Per record (missing spellings null): key and its data problems under the load rules."""
    status = map_status("overall_status")
    return records.select(
        "record_id",
        "extract_id",
        study_key().alias("study_key"),
        F.col("start_date").isNull().alias("null_date"),
        (F.col("start_date").isNotNull() & lenient_date("start_date").isNull()).alias("bad_date"),
        (~is_valid_status(status, LOADER_VALID_STATUSES)).alias("unexpected_status"),
        (F.size(split_conditions("conditions")) == 0).alias("no_conditions"),
    )


def extract_quality_metrics(extracts: DataFrame, records: DataFrame) -> DataFrame:
    """Per export: distinct records and the data problems they bring.

    ``repeated_keys`` counts records whose key also belongs to a record with a
    smaller id; it equals the export's records minus the keys whose first
    record it holds, so no per-record join back is needed.
    """
    flags = record_flags(records)
    per_extract = flags.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_date").alias("null_dates"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("unexpected_status").alias("unexpected_statuses"),
        F.count_if("no_conditions").alias("no_conditions"),
    )
    winners = (
        flags.groupBy("study_key")
        .agg(F.min_by("extract_id", "record_id").alias("extract_id"))
        .groupBy("extract_id")
        .agg(F.count(F.lit(1)).alias("first_records"))
    )
    zero = F.lit(0).cast("long")
    return (
        extracts.select("extract_id")
        .join(per_extract, "extract_id", "left")
        .join(winners, "extract_id", "left")
        .select(
            "extract_id",
            F.coalesce("rows", zero).alias("rows"),
            F.coalesce("null_dates", zero).alias("null_dates"),
            F.coalesce("bad_dates", zero).alias("bad_dates"),
            F.coalesce("unexpected_statuses", zero).alias("unexpected_statuses"),
            F.coalesce("no_conditions", zero).alias("no_conditions"),
            (F.coalesce("rows", zero) - F.coalesce("first_records", zero)).alias("repeated_keys"),
        )
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Per record: the sorted reasons it would break the stored tables' rules (empty if none)."""
    status = map_status("overall_status")

    def longer(c, n):
        return F.coalesce(F.length(c) > n, F.lit(False))

    reasons = [
        ("missing_title", F.col("brief_title").isNull()),
        ("missing_org", F.col("organization_full_name").isNull()),
        ("missing_status", F.col("overall_status").isNull()),
        ("missing_type", F.col("study_type").isNull()),
        ("invalid_status", status.isNotNull() & ~status.isin(list(TABLE_ALLOWED_STATUSES))),
        ("bad_date", F.col("start_date").isNotNull() & lenient_date("start_date").isNull()),
        (
            "too_long",
            longer("responsible_party", 100)
            | longer("organization_class", 50)
            | longer(status, 50)
            | longer("study_type", 50)
            | longer("phases", 50)
            | longer("primary_purpose", 50),
        ),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]))
    return records.withColumn("reasons", F.array_sort(found))


def column_profile(raw: DataFrame) -> DataFrame:
    """Missing, distinct, longest, most frequent and padded values of every raw text column.

    Values are counted first, so what is left to compare is one row per column
    and distinct value, whatever the most frequent value's share of the rows.
    """
    cells = distinct_records(raw.select("record_id", *RAW_TEXT_COLUMNS)).unpivot([], list(RAW_TEXT_COLUMNS), "column_name", "value")
    counted = cells.groupBy("column_name", null_tokens_to_null("value").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    found = counted.groupBy("column_name").agg(
        F.sum(F.when(~filled, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("rank"), "value"))).alias("top"),
        F.sum(F.when(F.col("value") != strip_unicode("value"), F.col("n"))).alias("padded"),
    )
    names = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, RAW_TEXT_COLUMNS))).alias("column_name"))
    none = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", none).alias("nulls"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        "max_length",
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), none).alias("top_count"),
        F.coalesce("padded", none).alias("padded"),
    )


# ---------------------------------------------------------------- entry points


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_raw_tokens(distinct_records(read_table(spark, tables_dir, "trial_records")))


def study_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's study key (title, full title, organisation, start date)."""
    return record_keys(_records(spark, tables_dir))


def study_key_original_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's key with the organisation slot empty, as the original loader made it."""
    return record_keys(_records(spark, tables_dir), include_org=False)


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's start date parsed leniently and strictly."""
    return parse_dates(distinct_records(read_table(spark, tables_dir, "trial_records")))


def map_statuses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's status with rare statuses mapped to nearby ones."""
    return map_statuses(distinct_records(read_table(spark, tables_dir, "trial_records")))


def normalize_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's delivered headers normalised and mapped to study columns."""
    return normalize_headers(read_table(spark, tables_dir, "extracts"))


def extract_manifest_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export against its manifest: row counts, missing columns, extra headers, lateness."""
    return manifest_check(read_table(spark, tables_dir, "extracts"), read_table(spark, tables_dir, "trial_records"))


def extract_quality_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: distinct records and the data problems they bring."""
    return extract_quality_metrics(read_table(spark, tables_dir, "extracts"), _records(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw export's text columns, to find data problems before a load."""
    return column_profile(read_table(spark, tables_dir, "trial_records"))


def quarantine_invalid_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write quarantined records (with reasons) and the records that continue to the load."""
    root = f"{output_root(spark)}/quarantine"
    checked = quarantine_reasons(_records(spark, tables_dir))
    checked.write.mode("overwrite").parquet(f"{root}/_checked")
    checked = spark.read.parquet(f"{root}/_checked")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{root}/quarantined")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{root}/accepted")
    return spark.read.parquet(f"{root}/quarantined").select("record_id", "reasons")


# ------------------------------------------------------- result statements (DuckDB)

_DISTINCT_RAW = "SELECT DISTINCT * FROM trial_records"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END"


RECORD_KEYS_SQL = f"SELECT DISTINCT record_id, {key_sql(True)} AS study_key FROM ({RAW_NULLED_SQL})"
RECORD_KEYS_ORIGINAL_SQL = f"SELECT DISTINCT record_id, {key_sql(False)} AS study_key FROM ({RAW_NULLED_SQL})"

PARSE_DATES_SQL = f"""
SELECT record_id, start_date AS raw, {lenient_date_sql(_nulled('start_date'))} AS lenient_date,
       {strict_date_sql(_nulled('start_date'))} AS strict_date FROM ({_DISTINCT_RAW})"""

MAP_STATUSES_SQL = f"""
SELECT record_id, overall_status AS raw_status, {map_status_sql(_nulled('overall_status'))} AS mapped_status
FROM ({_DISTINCT_RAW})"""

_TARGET_CASE = "CASE " + " ".join(f"WHEN n = '{h}' THEN '{t}'" for h, t in HEADER_TARGETS.items()) + " END"
_NORMALIZED = f"regexp_replace(lower({strip_sql('raw_header')}), '[^a-z0-9_]', '_', 'g')"

NORMALIZED_HEADERS_SQL = f"""
SELECT extract_id, position, raw_header, n AS normalized, {_TARGET_CASE} AS target_column FROM (
  SELECT extract_id, CAST(generate_subscripts(header_names, 1) AS INTEGER) AS position, unnest(header_names) AS raw_header
  FROM extracts) h, LATERAL (SELECT {_NORMALIZED} AS n)"""

MANIFEST_CHECK_SQL = f"""
WITH h AS ({NORMALIZED_HEADERS_SQL}),
mapped AS (SELECT extract_id, list_sort(list(DISTINCT target_column) FILTER (WHERE target_column IS NOT NULL)) AS got,
                  count(*) FILTER (WHERE target_column IS NULL) AS unmapped FROM h GROUP BY extract_id),
actual AS (SELECT extract_id, count(DISTINCT record_id) AS n FROM trial_records GROUP BY extract_id)
SELECT e.extract_id, e.declared_rows, coalesce(a.n, 0) AS actual_rows, e.declared_rows = coalesce(a.n, 0) AS rows_match,
       list_sort(list_filter({list(EXPECTED_COLUMNS)}, lambda x: NOT list_contains(coalesce(m.got, []), x))) AS missing_columns,
       CAST(coalesce(m.unmapped, 0) AS INTEGER) AS unmapped_headers,
       EXISTS (SELECT 1 FROM extracts o WHERE o.snapshot_date > e.snapshot_date AND o.received_at < e.received_at) AS is_late
FROM extracts e LEFT JOIN mapped m USING (extract_id) LEFT JOIN actual a USING (extract_id)"""

_STRIP_TOK = strip_sql("tok")

EXTRACT_QUALITY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({RAW_NULLED_SQL})),
f AS (
  SELECT record_id, extract_id, {key_sql(True)} AS study_key,
         start_date IS NULL AS null_date,
         start_date IS NOT NULL AND ({lenient_date_sql('start_date')}) IS NULL AS bad_date,
         coalesce(({map_status_sql('overall_status')}) IN ({VALID_STATUSES_SQL}), false) = false AS unexpected_status,
         coalesce((SELECT count(*) FROM (SELECT unnest(regexp_split_to_array(conditions, '[,|]')) AS tok)
                   WHERE length({_STRIP_TOK}) >= 3), 0) = 0 AS no_conditions
  FROM r),
m AS (SELECT study_key, min(record_id) AS first_id FROM f GROUP BY study_key),
agg AS (SELECT extract_id, count(*) AS rows, count(*) FILTER (WHERE null_date) AS null_dates, count(*) FILTER (WHERE bad_date) AS bad_dates,
               count(*) FILTER (WHERE unexpected_status) AS unexpected_statuses, count(*) FILTER (WHERE no_conditions) AS no_conditions,
               count(*) FILTER (WHERE f.record_id > m.first_id) AS repeated_keys
        FROM f JOIN m USING (study_key) GROUP BY extract_id)
SELECT e.extract_id, coalesce(rows, 0) AS rows, coalesce(null_dates, 0) AS null_dates, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(unexpected_statuses, 0) AS unexpected_statuses, coalesce(no_conditions, 0) AS no_conditions,
       coalesce(repeated_keys, 0) AS repeated_keys
FROM extracts e LEFT JOIN agg USING (extract_id)"""

QUARANTINE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({RAW_NULLED_SQL})),
s AS (SELECT *, {map_status_sql('overall_status')} AS ms FROM r),
q AS (SELECT record_id, list_sort(list_filter([
        CASE WHEN brief_title IS NULL THEN 'missing_title' END,
        CASE WHEN organization_full_name IS NULL THEN 'missing_org' END,
        CASE WHEN overall_status IS NULL THEN 'missing_status' END,
        CASE WHEN study_type IS NULL THEN 'missing_type' END,
        CASE WHEN ms IS NOT NULL AND ms NOT IN ({ALLOWED_STATUSES_SQL}) THEN 'invalid_status' END,
        CASE WHEN start_date IS NOT NULL AND ({lenient_date_sql('start_date')}) IS NULL THEN 'bad_date' END,
        CASE WHEN length(responsible_party) > 100 OR length(organization_class) > 50 OR length(ms) > 50
                  OR length(study_type) > 50 OR length(phases) > 50 OR length(primary_purpose) > 50 THEN 'too_long' END
      ], lambda x: x IS NOT NULL)) AS reasons FROM s)
SELECT record_id, reasons FROM q WHERE len(reasons) > 0"""

COLUMN_PROFILE_SQL = f"""
WITH cells AS (UNPIVOT (SELECT DISTINCT ON (record_id) {", ".join(f"coalesce({c}, '') AS {c}" for c in RAW_TEXT_COLUMNS)} FROM trial_records)
               ON {", ".join(RAW_TEXT_COLUMNS)} INTO NAME column_name VALUE v),
typed AS (SELECT column_name, CASE WHEN v IN ({NULL_TOKENS_SQL}) THEN NULL ELSE v END AS v FROM cells),
tops AS (SELECT column_name, v, count(*) AS n FROM typed WHERE v IS NOT NULL GROUP BY column_name, v
         QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1)
SELECT t.column_name, count(*) - count(t.v) AS nulls, count(DISTINCT t.v) AS distinct_values, max(length(t.v)) AS max_length,
       any_value(tops.v) AS top_value, coalesce(any_value(tops.n), 0) AS top_count,
       count(*) FILTER (WHERE t.v <> {strip_sql("t.v")}) AS padded
FROM typed t LEFT JOIN tops USING (column_name) GROUP BY t.column_name"""
