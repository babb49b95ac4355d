"""The stored tables' rules, run as queries that return their violations.

Parquet tables carry no constraints, so the rules a relational store would
enforce on write (not null, allowed statuses, column widths, unique keys and
foreign keys with cascading deletes) are checked here and reported as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.statuses import TABLE_ALLOWED_STATUSES
from trialkit.plans.analytics import stored_tables
from trialkit.plans.sql_rules import ALLOWED_STATUSES_SQL
from trialkit.sources.tables import output_root

# Columns each stored table requires to be present.
REQUIRED_COLUMNS = {
    "studies": ("study_key", "brief_title", "org_name", "overall_status", "study_type"),
    "conditions": ("condition_id", "condition_name"),
    "links": ("study_key", "condition_id"),
}

# Character limits of the study table's bounded text columns.
LENGTH_LIMITS = (
    ("study_key", 16),
    ("org_class", 50),
    ("responsible_party", 100),
    ("overall_status", 50),
    ("study_type", 50),
    ("phase", 50),
    ("primary_purpose", 50),
)


def null_counts(tables: dict[str, DataFrame], required: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per required column with its number of nulls (0 included); one scan per table."""
    parts = []
    for table_name, columns in required.items():
        counts = tables[table_name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], list(columns), "column_name", "null_count").select(
                F.lit(table_name).alias("table_name"), "column_name", "null_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_domain_violations(studies: DataFrame, allowed=TABLE_ALLOWED_STATUSES) -> DataFrame:
    """Studies whose non-null status is not exactly one of the allowed values."""
    status = F.col("overall_status")
    return studies.where(status.isNotNull() & ~status.isin(list(allowed))).select("study_key", "overall_status")


def length_violations(studies: DataFrame, limits=LENGTH_LIMITS) -> DataFrame:
    """One row per study and column whose value is longer than the column's limit (in characters)."""
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"), F.lit(n).alias("max_length"))
            for c, n in limits
        ]
    )
    broken = F.filter(checks, lambda x: x["length"] > x["max_length"])
    return studies.select("study_key", F.explode(broken).alias("v")).select(
        "study_key", "v.column_name", F.col("v.length").cast("int").alias("length"), F.col("v.max_length").cast("int").alias("max_length")
    )


def _repeats(df: DataFrame, key_name: str, cols: list[str], value: Column) -> DataFrame:
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), value.alias("key_value"), "occurrences")
    )


def unique_key_violations(studies: DataFrame, conditions: DataFrame, links: DataFrame) -> DataFrame:
    """Key values held by more than one row where the tables require uniqueness."""
    return (
        _repeats(studies, "studies.study_key", ["study_key"], F.col("study_key"))
        .unionByName(_repeats(conditions, "conditions.condition_id", ["condition_id"], F.col("condition_id").cast("string")))
        .unionByName(_repeats(conditions, "conditions.condition_name", ["condition_name"], F.col("condition_name")))
        .unionByName(
            _repeats(
                links,
                "links.study_key,condition_id",
                ["study_key", "condition_id"],
                F.concat_ws("|", "study_key", F.col("condition_id").cast("string")),
            )
        )
    )


def foreign_key_violations(studies: DataFrame, conditions: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct link pairs whose study or (non-null) condition does not exist."""
    pairs = links.select("study_key", "condition_id").distinct()
    keys = studies.select("study_key").distinct().withColumn("_study", F.lit(True))
    ids = conditions.select("condition_id").distinct().withColumn("_cond", F.lit(True))
    flagged = pairs.join(keys, "study_key", "left").join(ids, "condition_id", "left").select(
        "study_key",
        "condition_id",
        F.col("_study").isNull().alias("missing_study"),
        (F.col("condition_id").isNotNull() & F.col("_cond").isNull()).alias("missing_condition"),
    )
    return flagged.where(F.col("missing_study") | F.col("missing_condition"))


def cascade_delete_links(studies: DataFrame, conditions: DataFrame, links: DataFrame) -> DataFrame:
    """Link rows whose study exists and whose condition is null or exists; repeated rows stay."""
    ids = conditions.select("condition_id").distinct().withColumn("_cond", F.lit(True))
    surviving = links.join(studies.select("study_key"), "study_key", "left_semi")
    return (
        surviving.join(ids, "condition_id", "left")
        .where(F.col("condition_id").isNull() | F.col("_cond").isNotNull())
        .select("study_key", "condition_id")
    )


# ---------------------------------------------------------------- entry points


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    s, c, l = stored_tables(spark, tables_dir)
    return {"studies": s, "conditions": c, "links": l}


def constraint_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every column the stored tables require."""
    t = _stored(spark, tables_dir)
    named = {f"legacy_{k}": v for k, v in t.items()}
    required = {f"legacy_{k}": v for k, v in REQUIRED_COLUMNS.items()}
    return null_counts(named, required)


def constraint_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored studies whose status is outside the allowed list."""
    return status_domain_violations(_stored(spark, tables_dir)["studies"])


def constraint_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values longer than their column's limit."""
    return length_violations(_stored(spark, tables_dir)["studies"])


def constraint_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row where uniqueness is required."""
    return unique_key_violations(*stored_tables(spark, tables_dir))


def constraint_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link pairs whose study or condition does not exist."""
    return foreign_key_violations(*stored_tables(spark, tables_dir))


def cascade_delete_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the link table without links to missing parents and return it."""
    out = f"{output_root(spark)}/cascade_delete_links/links"
    cascade_delete_links(*stored_tables(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------- result statements (DuckDB)

NULL_COUNTS_SQL = """
SELECT 'legacy_studies' AS table_name, 'study_key' AS column_name, count(*) FILTER (WHERE study_key IS NULL) AS null_count FROM legacy_studies
UNION ALL SELECT 'legacy_studies', 'brief_title', count(*) FILTER (WHERE brief_title IS NULL) FROM legacy_studies
UNION ALL SELECT 'legacy_studies', 'org_name', count(*) FILTER (WHERE org_name IS NULL) FROM legacy_studies
UNION ALL SELECT 'legacy_studies', 'overall_status', count(*) FILTER (WHERE overall_status IS NULL) FROM legacy_studies
UNION ALL SELECT 'legacy_studies', 'study_type', count(*) FILTER (WHERE study_type IS NULL) FROM legacy_studies
UNION ALL SELECT 'legacy_conditions', 'condition_id', count(*) FILTER (WHERE condition_id IS NULL) FROM legacy_conditions
UNION ALL SELECT 'legacy_conditions', 'condition_name', count(*) FILTER (WHERE condition_name IS NULL) FROM legacy_conditions
UNION ALL SELECT 'legacy_links', 'study_key', count(*) FILTER (WHERE study_key IS NULL) FROM legacy_links
UNION ALL SELECT 'legacy_links', 'condition_id', count(*) FILTER (WHERE condition_id IS NULL) FROM legacy_links"""

STATUS_DOMAIN_VIOLATIONS_SQL = f"""
SELECT study_key, overall_status FROM legacy_studies
WHERE overall_status IS NOT NULL AND overall_status NOT IN ({ALLOWED_STATUSES_SQL})"""

LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT study_key, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, {n} AS max_length "
    f"FROM legacy_studies WHERE length({c}) > {n}"
    for c, n in LENGTH_LIMITS
)

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'studies.study_key' AS key_name, study_key AS key_value, count(*) AS occurrences FROM legacy_studies
  WHERE study_key IS NOT NULL GROUP BY study_key HAVING count(*) > 1
UNION ALL SELECT 'conditions.condition_id', CAST(condition_id AS VARCHAR), count(*) FROM legacy_conditions
  WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1
UNION ALL SELECT 'conditions.condition_name', condition_name, count(*) FROM legacy_conditions
  WHERE condition_name IS NOT NULL GROUP BY condition_name HAVING count(*) > 1
UNION ALL SELECT 'links.study_key,condition_id', study_key || '|' || CAST(condition_id AS VARCHAR), count(*) FROM legacy_links
  WHERE study_key IS NOT NULL AND condition_id IS NOT NULL GROUP BY study_key, condition_id HAVING count(*) > 1"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT DISTINCT l.study_key, l.condition_id,
         l.study_key NOT IN (SELECT study_key FROM legacy_studies) AS missing_study,
         l.condition_id IS NOT NULL AND l.condition_id NOT IN (SELECT condition_id FROM legacy_conditions) AS missing_condition
  FROM legacy_links l)
WHERE missing_study OR missing_condition"""

CASCADE_SURVIVING_LINKS_SQL = """
SELECT study_key, condition_id FROM legacy_links
WHERE study_key IN (SELECT study_key FROM legacy_studies)
  AND (condition_id IS NULL OR condition_id IN (SELECT condition_id FROM legacy_conditions))"""
