"""First-generation flat load: one study row per raw record and raw condition pairs.

No de-duplication: every raw row, copies included, becomes a study with a
0-based position id in record order.  Positions are assigned by the
distributed row numbering operator (range partitions plus per-partition
offsets), never by a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.dates import lenient_date
from trialkit.functions.text import CSV_NULL_TOKENS, null_tokens_to_null
from trialkit.operators.indexing import with_row_index
from trialkit.plans.sql_rules import CSV_NULL_TOKENS_SQL, RAW_NULLED_SQL, lenient_date_sql, strip_sql
from trialkit.sources.tables import null_raw_tokens, output_root, read_table


def positioned_records(raw: DataFrame) -> DataFrame:
    """Raw rows with ``study_id`` = 0-based position by record id (copies take consecutive ids)."""
    return with_row_index(raw, ["record_id"], "study_id", start=0)


def flat_studies(positioned: DataFrame) -> DataFrame:
    """The flat study table: five columns per raw row, dates parsed leniently, statuses as given."""
    rows = null_raw_tokens(positioned)
    return rows.select(
        "study_id",
        F.col("organization_full_name").alias("org_name"),
        F.col("overall_status").alias("status"),
        lenient_date("start_date").alias("start_date"),
        F.col("phases").alias("phase"),
        "study_type",
    )


def flat_conditions(positioned: DataFrame) -> DataFrame:
    """Distinct (study_id, name) from commas only, case kept, empty tokens dropped."""
    text = null_tokens_to_null(F.col("conditions"), CSV_NULL_TOKENS)
    names = split_conditions(text, delimiters=",", min_length=1, lower=False)
    return positioned.select("study_id", F.explode(names).alias("condition_name"))


# ---------------------------------------------------------------- entry points


STUDY_SOURCES = ("organization_full_name", "overall_status", "start_date", "phases", "study_type")


def _positioned(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return positioned_records(read_table(spark, tables_dir, "trial_records").select("record_id", *columns))


def flat_load_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write (replacing) the flat study and condition tables; return the flat studies."""
    root = f"{output_root(spark)}/flat_v1"
    positioned = _positioned(spark, tables_dir, *STUDY_SOURCES, "conditions")
    flat_studies(positioned).write.mode("overwrite").parquet(f"{root}/studies")
    flat_conditions(positioned).write.mode("overwrite").parquet(f"{root}/study_conditions")
    return spark.read.parquet(f"{root}/studies")


def flat_conditions_v1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-generation condition pairs: comma split, case kept, per positional study id."""
    return flat_conditions(_positioned(spark, tables_dir, "conditions"))


# ------------------------------------------------------- result statements (DuckDB)

_POSITIONED = "SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS study_id FROM trial_records"

FLAT_STUDIES_SQL = f"""
SELECT study_id, organization_full_name AS org_name, overall_status AS status,
       {lenient_date_sql('start_date')} AS start_date, phases AS phase, study_type
FROM (SELECT row_number() OVER (ORDER BY record_id) - 1 AS study_id, * FROM ({RAW_NULLED_SQL}))"""

FLAT_CONDITION_PAIRS_SQL = f"""
SELECT DISTINCT study_id, {strip_sql('tok')} AS condition_name FROM (
  SELECT study_id, unnest(regexp_split_to_array(conditions, ',')) AS tok
  FROM ({_POSITIONED}) WHERE conditions NOT IN ({CSV_NULL_TOKENS_SQL}))
WHERE length({strip_sql('tok')}) > 0"""
