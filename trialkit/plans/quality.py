"""Data-quality checks on the stored tables and the audit report that combines them.

Each check returns a small DataFrame (usually one row) with its counts and a
``passed`` flag.  The report runs all six, isolating failures: a check that
raises is reported as failed and the others still run.  Only one summary row
per check reaches the driver.
"""

from __future__ import annotations

import datetime
import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.plans.analytics import conditions_per_study, stored_tables
from trialkit.plans.settings import REFERENCE_DATE, YEAR_2026
from trialkit.sources.tables import literal_rows, output_root, read_table

log = logging.getLogger(__name__)


def _count() -> Column:
    return F.count(F.lit(1))


def duplicate_condition_names(conditions: DataFrame) -> DataFrame:
    """Condition names (exact text) stored under more than one row."""
    return (
        conditions.groupBy("condition_name")
        .agg(_count().alias("count"))
        .where(F.col("count") > 1)
    )


def orphans(studies: DataFrame, conditions: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct dangling condition ids and study keys in the link table."""
    ids = links.select("condition_id").where(F.col("condition_id").isNotNull()).distinct()
    keys = links.select("study_key").distinct()
    bad_ids = ids.join(conditions.select("condition_id"), "condition_id", "left_anti").select(_count()).scalar()
    bad_keys = keys.join(studies.select("study_key"), "study_key", "left_anti").select(_count()).scalar()
    return (
        links.sparkSession.range(1)
        .select(bad_ids.alias("orphan_condition_ids"), bad_keys.alias("orphan_study_keys"))
        .withColumn("passed", (F.col("orphan_condition_ids") + F.col("orphan_study_keys")) == 0)
    )


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def completeness(studies: DataFrame) -> DataFrame:
    """Empty titles and organisations (null or ''), null statuses and null start dates."""
    out = studies.agg(
        _count().alias("total"),
        F.count_if(_empty("brief_title")).alias("empty_titles"),
        F.count_if(_empty("org_name")).alias("empty_orgs"),
        F.count_if(F.col("overall_status").isNull()).alias("empty_statuses"),
        F.count_if(F.col("start_date").isNull()).alias("empty_dates"),
    )
    total_empty = F.col("empty_titles") + F.col("empty_orgs") + F.col("empty_statuses") + F.col("empty_dates")
    return out.select(
        "*",
        total_empty.alias("total_empty"),
        (F.col("total") * 4).alias("checked_fields"),
        (total_empty == 0).alias("passed"),
    )


def date_check(studies: DataFrame, as_of: datetime.date = REFERENCE_DATE, year_start: datetime.date = YEAR_2026) -> DataFrame:
    """Missing and future start dates (plus dates from ``year_start`` on, reported only)."""
    return studies.agg(
        _count().alias("total"),
        F.count_if(F.col("start_date").isNull()).alias("nulls"),
        F.count_if(F.col("start_date") > F.lit(as_of)).alias("future"),
        F.count_if(F.col("start_date") >= F.lit(year_start)).alias("year_2026_plus"),
    ).withColumn("passed", (F.col("nulls") + F.col("future")) == 0)


def _outlier_counts(per_key: DataFrame, many: int) -> DataFrame:
    return per_key.agg(
        F.count_if(F.col("num_conditions") == 0).alias("no_conditions"),
        F.count_if(F.col("num_conditions") > many).alias("many_conditions"),
        _count().alias("total_studies"),
    ).withColumn("passed", (F.col("no_conditions") + F.col("many_conditions")) == 0)


def condition_outliers(studies: DataFrame, links: DataFrame, many: int = 10) -> DataFrame:
    """Stored studies with no linked condition or more than ``many``, counted from the study table."""
    return _outlier_counts(conditions_per_study(studies, links), many)


def condition_outliers_links_only(links: DataFrame, many: int = 10) -> DataFrame:
    """The same counts grouping the link table alone, as the original audit did.

    Studies without any link row are invisible to this form.
    """
    per_key = links.groupBy("study_key").agg(F.count("condition_id").alias("num_conditions"))
    return _outlier_counts(per_key, many)


def _title_org_groups(studies: DataFrame) -> DataFrame:
    return studies.groupBy("brief_title", "org_name").agg(
        _count().alias("num_records"), F.count_distinct("start_date").alias("distinct_dates")
    )


def duplicate_groups(studies: DataFrame) -> DataFrame:
    """Number of (title, organisation) groups, nulls grouping together, holding several studies."""
    return (
        studies.groupBy("brief_title", "org_name")
        .agg(_count().alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("num_duplicate_groups"))
        .withColumn("passed", F.col("num_duplicate_groups") == 0)
    )


def duplicate_details(studies: DataFrame, top: int = 5, title_width: int = 50, org_width: int = 30) -> DataFrame:
    """The largest (title, organisation) groups with their number of distinct start dates."""
    order = [F.desc("num_records"), F.asc_nulls_last("brief_title"), F.asc_nulls_last("org_name")]
    largest = _title_org_groups(studies).where(F.col("num_records") > 1).orderBy(*order).limit(top)
    # The window runs over at most ``top`` rows.
    return largest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        F.substring("brief_title", 1, title_width).alias("brief_title"),
        F.substring("org_name", 1, org_width).alias("org_name"),
        "num_records",
        "distinct_dates",
    )


# ------------------------------------------------------------------ the report

AUDIT_COLUMNS = [("check_name", "string"), ("passed", "boolean"), ("metric", "bigint")]


def audit_checks(studies: DataFrame, conditions: DataFrame, links: DataFrame, as_of: datetime.date = REFERENCE_DATE):
    """Name and one-row metric frame of each of the six checks, in report order."""
    return [
        ("duplicate_conditions", lambda: duplicate_condition_names(conditions).select(_count().alias("metric"))),
        (
            "referential_integrity",
            lambda: orphans(studies, conditions, links).select(
                (F.col("orphan_condition_ids") + F.col("orphan_study_keys")).alias("metric")
            ),
        ),
        ("completeness", lambda: completeness(studies).select(F.col("total_empty").alias("metric"))),
        ("dates", lambda: date_check(studies, as_of).select((F.col("nulls") + F.col("future")).alias("metric"))),
        (
            "condition_outliers",
            lambda: condition_outliers(studies, links).select(
                (F.col("no_conditions") + F.col("many_conditions")).alias("metric")
            ),
        ),
        ("duplicate_groups", lambda: duplicate_groups(studies).select(F.col("num_duplicate_groups").alias("metric"))),
    ]


def run_audit(checks) -> list[tuple]:
    """Evaluate each check; one that raises counts as failed and the rest still run."""
    rows = []
    for name, build in checks:
        try:
            metric = build().first()["metric"]
            rows.append((name, metric == 0, int(metric)))
        except Exception as exc:  # a broken check must not stop the audit
            log.error("quality check %s failed: %s", name, exc)
            rows.append((name, False, None))
    failing = sum(1 for _, ok, _ in rows if not ok)
    rows.append(("overall", failing == 0, failing))
    return rows


def quality_audit_report(
    spark: SparkSession,
    studies: DataFrame,
    conditions: DataFrame,
    links: DataFrame,
    out_dir: str,
    as_of: datetime.date = REFERENCE_DATE,
) -> DataFrame:
    """Run the six checks, write the verdicts and the largest duplicate groups, return the verdicts."""
    rows = run_audit(audit_checks(studies, conditions, links, as_of))
    report = literal_rows(spark, rows, AUDIT_COLUMNS)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    duplicate_details(studies).write.mode("overwrite").parquet(f"{out_dir}/duplicate_details")
    for name, ok, metric in rows:
        log.info("check %-22s %s metric=%s", name, "PASS" if ok else "FAIL", metric)
    return spark.read.parquet(f"{out_dir}/report")


# ---------------------------------------------------------------- entry points


def dq_duplicate_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition names stored under more than one row."""
    return duplicate_condition_names(read_table(spark, tables_dir, "legacy_conditions"))


def dq_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dangling condition ids and study keys in the link table."""
    return orphans(*stored_tables(spark, tables_dir))


def dq_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty titles, organisations, statuses and start dates of stored studies."""
    return completeness(read_table(spark, tables_dir, "legacy_studies"))


def dq_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and future start dates of stored studies."""
    return date_check(read_table(spark, tables_dir, "legacy_studies"))


def dq_condition_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored studies with no condition or more than ten, from the study table."""
    s, _, l = stored_tables(spark, tables_dir)
    return condition_outliers(s, l)


def dq_condition_outliers_links_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition outliers grouping the link table alone, as the original audit did."""
    return condition_outliers_links_only(read_table(spark, tables_dir, "legacy_links"))


def dq_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of (title, organisation) groups holding several stored studies."""
    return duplicate_groups(read_table(spark, tables_dir, "legacy_studies"))


def dq_duplicate_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest (title, organisation) groups with their distinct start dates."""
    return duplicate_details(read_table(spark, tables_dir, "legacy_studies"))


def quality_audit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six checks, write the verdicts and return them with an overall verdict."""
    out_dir = f"{output_root(spark)}/quality_audit/{time.strftime('%Y%m%dT%H%M%S')}-{time.time_ns() % 10**9:09d}"
    return quality_audit_report(spark, *stored_tables(spark, tables_dir), out_dir=out_dir)


# ------------------------------------------------------- result statements (DuckDB)

_AS_OF = f"DATE '{REFERENCE_DATE.isoformat()}'"

DUPLICATE_CONDITION_NAMES_SQL = """
SELECT condition_name, count(*) AS count FROM legacy_conditions GROUP BY condition_name HAVING count(*) > 1"""

ORPHANS_SQL = """
WITH a AS (SELECT count(DISTINCT condition_id) AS n FROM legacy_links
           WHERE condition_id IS NOT NULL AND condition_id NOT IN (SELECT condition_id FROM legacy_conditions)),
     b AS (SELECT count(DISTINCT study_key) AS n FROM legacy_links
           WHERE study_key NOT IN (SELECT study_key FROM legacy_studies))
SELECT a.n AS orphan_condition_ids, b.n AS orphan_study_keys, a.n + b.n = 0 AS passed FROM a, b"""

COMPLETENESS_SQL = """
SELECT *, empty_titles + empty_orgs + empty_statuses + empty_dates AS total_empty, 4 * total AS checked_fields,
       empty_titles + empty_orgs + empty_statuses + empty_dates = 0 AS passed
FROM (SELECT count(*) AS total, count(*) FILTER (WHERE brief_title IS NULL OR brief_title = '') AS empty_titles,
             count(*) FILTER (WHERE org_name IS NULL OR org_name = '') AS empty_orgs, count(*) FILTER (WHERE overall_status IS NULL) AS empty_statuses,
             count(*) FILTER (WHERE start_date IS NULL) AS empty_dates FROM legacy_studies)"""

DATE_CHECK_SQL = f"""
SELECT *, nulls + future = 0 AS passed FROM (
  SELECT count(*) AS total, count(*) FILTER (WHERE start_date IS NULL) AS nulls, count(*) FILTER (WHERE start_date > {_AS_OF}) AS future,
         count(*) FILTER (WHERE start_date >= DATE '{YEAR_2026.isoformat()}') AS year_2026_plus FROM legacy_studies)"""

CONDITION_OUTLIERS_SQL = """
SELECT count(*) FILTER (WHERE n = 0) AS no_conditions, count(*) FILTER (WHERE n > 10) AS many_conditions, count(*) AS total_studies,
       count(*) FILTER (WHERE n = 0) + count(*) FILTER (WHERE n > 10) = 0 AS passed
FROM (SELECT s.study_key, count(l.condition_id) AS n FROM legacy_studies s
      LEFT JOIN legacy_links l ON s.study_key = l.study_key GROUP BY s.study_key)"""

CONDITION_OUTLIERS_LINKS_ONLY_SQL = """
SELECT count(*) FILTER (WHERE n = 0) AS no_conditions, count(*) FILTER (WHERE n > 10) AS many_conditions, count(*) AS total_studies,
       count(*) FILTER (WHERE n = 0) + count(*) FILTER (WHERE n > 10) = 0 AS passed
FROM (SELECT study_key, count(condition_id) AS n FROM legacy_links GROUP BY study_key)"""

DUPLICATE_GROUPS_SQL = """
SELECT count(*) FILTER (WHERE n > 1) AS num_duplicate_groups, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT brief_title, org_name, count(*) AS n FROM legacy_studies GROUP BY brief_title, org_name)"""

DUPLICATE_DETAILS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_records DESC, brief_title NULLS LAST, org_name NULLS LAST) AS INTEGER) AS rank_no,
       substr(brief_title, 1, 50) AS brief_title, substr(org_name, 1, 30) AS org_name, num_records, distinct_dates
FROM (SELECT brief_title, org_name, count(*) AS num_records, count(DISTINCT start_date) AS distinct_dates
      FROM legacy_studies GROUP BY brief_title, org_name HAVING count(*) > 1
      ORDER BY num_records DESC, brief_title NULLS LAST, org_name NULLS LAST LIMIT 5)"""

AUDIT_REPORT_SQL = f"""
WITH m AS (
  SELECT 'duplicate_conditions' AS check_name,
         (SELECT count(*) FROM ({DUPLICATE_CONDITION_NAMES_SQL})) AS metric, 1 AS k
  UNION ALL SELECT 'referential_integrity', (SELECT orphan_condition_ids + orphan_study_keys FROM ({ORPHANS_SQL})), 2
  UNION ALL SELECT 'completeness', (SELECT total_empty FROM ({COMPLETENESS_SQL})), 3
  UNION ALL SELECT 'dates', (SELECT nulls + future FROM ({DATE_CHECK_SQL})), 4
  UNION ALL SELECT 'condition_outliers', (SELECT no_conditions + many_conditions FROM ({CONDITION_OUTLIERS_SQL})), 5
  UNION ALL SELECT 'duplicate_groups', (SELECT num_duplicate_groups FROM ({DUPLICATE_GROUPS_SQL})), 6)
SELECT check_name, metric = 0 AS passed, metric FROM m
UNION ALL SELECT 'overall', count(*) FILTER (WHERE metric <> 0) = 0, count(*) FILTER (WHERE metric <> 0) FROM m"""
