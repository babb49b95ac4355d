"""Registry load: raw registry rows into the study, condition and link tables.

Stages, all lazy DataFrame transformations:

1. null the missing-value spellings and fingerprint each record (study key);
2. keep the first record per key (smallest ``record_id``), a partially
   aggregated group-by that tolerates hot keys;
3. conform the kept record to the study schema: status mapping, date parsing;
4. split the kept record's conditions into distinct clean names;
5. number the distinct names in code-point order (the condition dimension) and
   swap names for ids (the link table).

``load_registry`` returns the three tables; ``registry_load_job`` also validates
them, publishes them as one snapshot and reports counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.dates import lenient_date, strict_date
from trialkit.functions.keys import study_key
from trialkit.functions.statuses import LOADER_VALID_STATUSES, is_valid_status, map_status
from trialkit.operators.dedup import keep_first
from trialkit.operators.indexing import with_row_index
from trialkit.plans.sql_rules import STUDY_COLUMNS_SQL, VALID_STATUSES_SQL, loaded_ctes
from trialkit.sources.tables import read_raw_records

log = logging.getLogger(__name__)

# Columns of the stored study table, in order.
STUDY_COLUMNS = (
    "study_key",
    "brief_title",
    "full_title",
    "org_name",
    "org_class",
    "responsible_party",
    "overall_status",
    "study_type",
    "phase",
    "start_date",
    "standard_age",
    "primary_purpose",
)


@dataclass
class RegistryTables:
    """The three stored tables of one load; ``kept`` also carries record_id and conditions."""

    kept: DataFrame
    studies: DataFrame
    conditions: DataFrame
    links: DataFrame


def fingerprint(records: DataFrame, include_org: bool = True, width: int = 16) -> DataFrame:
    """Add ``study_key`` to raw records whose missing-value spellings are already null."""
    org = "organization_full_name" if include_org else None
    return records.withColumn("study_key", study_key(organization=org, width=width))


def conform_studies(kept: DataFrame, date_mode: str = "lenient") -> DataFrame:
    """Map a kept raw record to the study schema (plus ``record_id``, ``extract_id``, ``conditions`` and ``enrollment`` as text)."""
    parse = lenient_date if date_mode == "lenient" else strict_date

    def col_or_null(name):
        return F.col(name) if name in kept.columns else F.lit(None).cast("string")

    return kept.select(
        "study_key",
        col_or_null("brief_title").alias("brief_title"),
        col_or_null("full_title").alias("full_title"),
        col_or_null("organization_full_name").alias("org_name"),
        col_or_null("organization_class").alias("org_class"),
        col_or_null("responsible_party").alias("responsible_party"),
        map_status(col_or_null("overall_status")).alias("overall_status"),
        col_or_null("study_type").alias("study_type"),
        col_or_null("phases").alias("phase"),
        parse(col_or_null("start_date")).alias("start_date"),
        col_or_null("standard_age").alias("standard_age"),
        col_or_null("primary_purpose").alias("primary_purpose"),
        "record_id",
        col_or_null("extract_id").cast("long").alias("extract_id"),
        col_or_null("conditions").alias("conditions"),
        col_or_null("enrollment").alias("enrollment"),
    )


def kept_studies(records: DataFrame, include_org: bool = True, date_mode: str = "lenient") -> DataFrame:
    """Deduplicated, conformed studies with ``record_id``, ``extract_id`` and ``conditions``."""
    keyed = fingerprint(records, include_org=include_org)
    return conform_studies(keep_first(keyed, "study_key", "record_id"), date_mode=date_mode)


def study_condition_pairs(kept: DataFrame) -> DataFrame:
    """Distinct ``(study_key, condition_name)`` pairs from each kept record's conditions text."""
    return kept.select("study_key", F.explode(split_conditions("conditions")).alias("condition_name"))


def condition_dimension(pairs: DataFrame) -> DataFrame:
    """Distinct condition names numbered from 1 in code-point order, without gaps."""
    names = pairs.select("condition_name").distinct()
    return with_row_index(names, ["condition_name"], "condition_id").select("condition_id", "condition_name")


def study_condition_bridge(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace condition names by their dimension ids (the optimizer broadcasts a small dimension)."""
    return pairs.join(dimension, "condition_name").select("study_key", "condition_id")


def load_registry(
    records: DataFrame,
    include_org: bool = True,
    date_mode: str = "lenient",
    strict_status: bool = False,
) -> RegistryTables:
    """Build studies, conditions and links from raw records (missing spellings already null).

    ``include_org=False`` leaves the organisation slot of the key empty and
    ``date_mode='strict'`` parses only full dates, as the original loader did.
    ``strict_status`` drops studies whose mapped status is not a valid loader
    status, after keep-first, together with their conditions.
    """
    kept = kept_studies(records, include_org=include_org, date_mode=date_mode)
    if strict_status:
        kept = kept.where(is_valid_status("overall_status", LOADER_VALID_STATUSES))
    pairs = study_condition_pairs(kept)
    dimension = condition_dimension(pairs)
    links = study_condition_bridge(pairs, dimension)
    return RegistryTables(kept=kept, studies=kept.select(*STUDY_COLUMNS), conditions=dimension, links=links)


def unexpected_statuses(studies: DataFrame, valid=LOADER_VALID_STATUSES) -> DataFrame:
    """Studies per mapped status outside ``valid`` (null gets its own row)."""
    return (
        studies.where(~is_valid_status("overall_status", valid))
        .groupBy("overall_status")
        .agg(F.count(F.lit(1)).alias("number_of_studies"))
    )


# ---------------------------------------------------------------- entry points


def registry_tables(spark: SparkSession, tables_dir: str, **options) -> RegistryTables:
    return load_registry(read_raw_records(spark, tables_dir), **options)


def extract_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean condition names of every loaded study."""
    kept = kept_studies(read_raw_records(spark, tables_dir))
    return study_condition_pairs(kept)


def condition_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The condition dimension with stable ids."""
    return registry_tables(spark, tables_dir).conditions


def study_condition_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study-condition link table."""
    return registry_tables(spark, tables_dir).links


def dedup_keep_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study key: the first record id and how many distinct records share the key."""
    keyed = fingerprint(read_raw_records(spark, tables_dir)).select("study_key", "record_id")
    return keyed.groupBy("study_key").agg(
        F.min("record_id").alias("kept_record_id"),
        F.count_distinct("record_id").alias("records"),
    )


def unexpected_statuses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded studies whose mapped status is not a valid loader status, by value."""
    return unexpected_statuses(kept_studies(read_raw_records(spark, tables_dir)))


# ------------------------------------------------------- result statements (DuckDB)

REGISTRY_STUDIES_SQL = f"WITH {loaded_ctes()} SELECT {STUDY_COLUMNS_SQL} FROM studies"
REGISTRY_STUDIES_ORIGINAL_KEYS_SQL = (
    f"WITH {loaded_ctes(include_org=False, strict_dates=True)} SELECT {STUDY_COLUMNS_SQL} FROM studies"
)
REGISTRY_STUDIES_VALID_STATUS_SQL = f"WITH {loaded_ctes(strict_status=True)} SELECT {STUDY_COLUMNS_SQL} FROM studies"
STUDY_CONDITION_PAIRS_SQL = f"WITH {loaded_ctes()} SELECT study_key, condition_name FROM pairs"
CONDITION_DIMENSION_SQL = f"WITH {loaded_ctes()} SELECT condition_id, condition_name FROM dim"
STUDY_CONDITION_LINKS_SQL = f"WITH {loaded_ctes()} SELECT study_key, condition_id FROM links"
KEEP_FIRST_PER_KEY_SQL = f"""WITH {loaded_ctes()}
SELECT study_key, min(record_id) AS kept_record_id, count(DISTINCT record_id) AS records FROM keyed GROUP BY study_key"""
UNEXPECTED_STATUS_COUNTS_SQL = f"""WITH {loaded_ctes()}
SELECT overall_status, count(*) AS number_of_studies FROM studies
WHERE overall_status IS NULL OR overall_status NOT IN ({VALID_STATUSES_SQL}) GROUP BY overall_status"""


def registry_studies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The studies a registry load keeps, without writing anything."""
    return registry_tables(spark, tables_dir).studies


REGISTRY_TABLE_COUNTS_SQL = f"""WITH {loaded_ctes()}
SELECT 'studies' AS table_name, count(*) AS row_count FROM studies
UNION ALL SELECT 'conditions', count(*) FROM dim
UNION ALL SELECT 'study_conditions', count(*) FROM links"""
