"""Profiles of a fresh registry load: organisations, conditions, co-occurrence,
duplicates, title and name variants, and reconciliation with the stored export.

Condition facts are read straight from each kept record's conditions text
(exploded in place), so no study-to-link join is needed to attach a study's
status, organisation or year to its conditions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.numbers import pct, round_ratio
from trialkit.functions.text import strip_unicode
from trialkit.operators.variants import variant_clusters
from trialkit.plans.loading import kept_studies, study_condition_pairs
from trialkit.plans.sql_rules import loaded_ctes, pct_sql, round1_sql, strip_sql
from trialkit.plans.settings import REFERENCE_DATE
from trialkit.sources.tables import read_raw_records, read_table

COMPLETED, RECRUITING = "COMPLETED", "RECRUITING"
# Shorter condition names are variants of each other only if their letters and digits are equal.
VARIANT_MIN_LENGTH = 8


def _is(status: str) -> Column:
    return F.col("overall_status") == F.lit(status)


def _count() -> Column:
    return F.count(F.lit(1))


def _with_names(kept: DataFrame, *cols: str) -> DataFrame:
    """One row per (kept study, condition name) carrying the study's ``cols``."""
    return kept.select(*cols, F.explode(split_conditions("conditions")).alias("condition_name"))


def organization_summary(kept: DataFrame) -> DataFrame:
    """Every organisation: studies, distinct conditions, completion and start-date range."""
    per_org = kept.groupBy("org_name").agg(
        _count().alias("number_of_studies"),
        F.count_if(_is(COMPLETED)).alias("completed"),
        F.min("start_date").alias("first_start_date"),
        F.max("start_date").alias("last_start_date"),
    )
    conds = _with_names(kept, "org_name").groupBy("org_name").agg(
        F.count_distinct("condition_name").alias("num_unique_conditions")
    )
    return per_org.join(conds, per_org.org_name.eqNullSafe(conds.org_name), "left").select(
        per_org.org_name,
        "number_of_studies",
        F.coalesce("num_unique_conditions", F.lit(0)).alias("num_unique_conditions"),
        "completed",
        pct("completed", "number_of_studies").alias("completion_rate"),
        "first_start_date",
        "last_start_date",
    )


def condition_summary(kept: DataFrame) -> DataFrame:
    """Every condition: studies, coverage of all studies, completed and recruiting studies."""
    total = kept.select(_count()).scalar()
    return (
        _with_names(kept, "overall_status")
        .groupBy("condition_name")
        .agg(
            _count().alias("number_of_studies"),
            F.count_if(_is(COMPLETED)).alias("completed_studies"),
            F.count_if(_is(RECRUITING)).alias("recruiting_studies"),
        )
        .select(
            "condition_name",
            "number_of_studies",
            pct("number_of_studies", total).alias("coverage_percentage"),
            "completed_studies",
            "recruiting_studies",
        )
    )


def condition_by_year(kept: DataFrame) -> DataFrame:
    """Dated studies per (condition, start year) with completed counts."""
    dated = kept.where(F.col("start_date").isNotNull()).withColumn("year", F.year("start_date"))
    return (
        _with_names(dated, "year", "overall_status")
        .groupBy("condition_name", "year")
        .agg(_count().alias("number_of_studies"), F.count_if(_is(COMPLETED)).alias("completed"))
        .select("condition_name", F.col("year").cast("int").alias("year"), "number_of_studies", "completed")
    )


def condition_cooccurrence(kept: DataFrame) -> DataFrame:
    """Studies listing both names, for every pair of conditions that share a study.

    Pairs are formed inside each study's own sorted name list (array
    expressions, no join), then counted with a partially aggregated group-by.
    """
    names = F.array_sort(split_conditions("conditions"))
    with_names = kept.select(names.alias("names")).where(F.size("names") >= 2)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("names") - 1),
            lambda i: F.transform(
                F.slice("names", i + 1, F.size("names")),
                lambda b: F.struct(F.element_at("names", i).alias("condition_a"), b.alias("condition_b")),
            ),
        )
    )
    return (
        with_names.select(F.explode(pairs).alias("p"))
        .groupBy("p.condition_a", "p.condition_b")
        .agg(_count().alias("shared_studies"))
    )


def duplicate_group_members(kept: DataFrame) -> DataFrame:
    """Studies sharing title and organisation (nulls equal) with another study, with the group size."""
    sizes = kept.groupBy("brief_title", "org_name").agg(_count().alias("group_size")).where(F.col("group_size") > 1)
    s = sizes.select(F.col("brief_title").alias("g_title"), F.col("org_name").alias("g_org"), "group_size")
    cond = kept.brief_title.eqNullSafe(s.g_title) & kept.org_name.eqNullSafe(s.g_org)
    return kept.join(s, cond).select("study_key", "brief_title", "org_name", "start_date", "group_size")


def folded_title(col: str | Column) -> Column:
    """Lower-cased title with white-space runs collapsed to one space and ends trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)[\s\x1c-\x1f]+", " "))


def title_variant_groups(kept: DataFrame) -> DataFrame:
    """Titles of one organisation that differ only in letter case or spacing."""
    return (
        kept.where(F.col("brief_title").isNotNull() & F.col("org_name").isNotNull())
        .groupBy(folded_title("brief_title").alias("folded_title"), "org_name")
        .agg(F.count_distinct("brief_title").alias("variants"), _count().alias("studies"))
        .where(F.col("variants") > 1)
    )


def snapshot_reconciliation(new_studies: DataFrame, stored_studies: DataFrame) -> DataFrame:
    """Each study key on either side: added, removed, changed (title, status or date) or same."""
    n = new_studies.select(
        "study_key",
        F.col("brief_title").alias("n_title"),
        F.col("overall_status").alias("new_status"),
        F.col("start_date").alias("n_date"),
        F.lit(True).alias("in_new"),
    )
    o = stored_studies.select(
        "study_key",
        F.col("brief_title").alias("o_title"),
        F.col("overall_status").alias("legacy_status"),
        F.col("start_date").alias("o_date"),
        F.lit(True).alias("in_old"),
    )
    same = (
        F.col("n_title").eqNullSafe(F.col("o_title"))
        & F.col("new_status").eqNullSafe(F.col("legacy_status"))
        & F.col("n_date").eqNullSafe(F.col("o_date"))
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(same, "same")
        .otherwise("changed")
    )
    return n.join(o, "study_key", "full_outer").select("study_key", change.alias("change"), "legacy_status", "new_status")


def condition_variant_clusters(kept: DataFrame, min_length: int = VARIANT_MIN_LENGTH) -> DataFrame:
    """Clusters of condition names that are spelling variants, chained transitively."""
    names = study_condition_pairs(kept).select("condition_name")
    return variant_clusters(names, "condition_name", min_length)


def organization_variant_clusters(kept: DataFrame, min_length: int = 10) -> DataFrame:
    """Clusters of organisation names that are spelling or punctuation variants."""
    return variant_clusters(kept.select("org_name"), "org_name", min_length)


def studies_by_age_group(kept: DataFrame) -> DataFrame:
    """Studies per age group (the space-separated groups of standard_age; null is its own group)."""
    groups = F.array_distinct(F.filter(F.split(F.col("standard_age"), r"(?U)\s+"), lambda g: g != F.lit("")))
    exploded = kept.select(
        F.explode_outer(F.when(F.size(groups) > 0, groups)).alias("age_group"), "overall_status", "study_type"
    )
    return (
        exploded.groupBy("age_group")
        .agg(
            _count().alias("number_of_studies"),
            F.count_if(_is(COMPLETED)).alias("completed"),
            F.count_if(F.col("study_type") == F.lit("INTERVENTIONAL")).alias("interventional"),
        )
        .withColumn("completion_rate", pct("completed", "number_of_studies"))
    )


def sponsor_class_summary(kept: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Studies by organisation class and study type: share, completion and mean days since start."""
    total = kept.select(_count()).scalar()
    days = F.datediff(F.lit(as_of), F.col("start_date"))
    return (
        kept.groupBy("org_class", "study_type")
        .agg(
            _count().alias("number_of_studies"),
            F.count_if(_is(COMPLETED)).alias("completed"),
            F.count("start_date").alias("dated"),
            F.sum(days).alias("days"),
        )
        .select(
            "org_class",
            "study_type",
            "number_of_studies",
            pct("number_of_studies", total).alias("percentage"),
            "completed",
            pct("completed", "number_of_studies").alias("completion_rate"),
            round_ratio("days", "dated", 1).alias("average_days_since_start"),
        )
    )


def status_transitions(new_studies: DataFrame, stored_studies: DataFrame) -> DataFrame:
    """For studies in both the stored export and a fresh load: studies per (stored, new) status pair."""
    n = new_studies.select("study_key", F.col("overall_status").alias("new_status"))
    o = stored_studies.select("study_key", F.col("overall_status").alias("legacy_status"))
    return (
        o.join(n, "study_key")
        .groupBy("legacy_status", "new_status")
        .agg(_count().alias("number_of_studies"))
    )


def single_phases() -> Column:
    """The distinct phases that a study's phase text combines."""
    parts = F.filter(F.split("phase", r"\|"), lambda part: part.rlike(r"\S"))
    plain = F.transform(parts, lambda part: F.regexp_replace(F.upper(part), r"[\s_]", ""))
    known = F.transform(
        plain,
        lambda part: F.when(part == "EARLYPHASE1", "EARLY_PHASE1").when(part.rlike("^PHASE[1-4]$"), part).otherwise("OTHER"),
    )
    return F.when(F.size(known) > 0, F.array_distinct(known)).otherwise(F.array(F.lit("NOT_SPECIFIED")))


def phase_status_matrix(kept: DataFrame) -> DataFrame:
    """Studies per single phase and status; a study of combined phases counts in each."""
    single = kept.select(F.explode(single_phases()).alias("phase"), "overall_status")
    counts = single.groupBy("phase", "overall_status").agg(F.count(F.lit(1)).alias("number_of_studies"))
    of_phase = F.sum("number_of_studies").over(Window.partitionBy("phase"))
    return counts.withColumn("percentage", pct(F.col("number_of_studies"), of_phase))


def enrollment_by_phase(kept: DataFrame) -> DataFrame:
    """Planned enrollment per single phase: studies, those with a number, its median and total.

    ``1,234`` is a number; other text and numbers beyond 32 bits are not.
    """
    text = strip_unicode("enrollment")
    number = F.when(text.rlike(r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"), F.replace(text, F.lit(","), F.lit("")).try_cast("int"))
    single = kept.select(F.explode(single_phases()).alias("phase"), number.alias("enrollment"))
    return single.groupBy("phase").agg(
        _count().alias("number_of_studies"),
        F.count("enrollment").alias("with_enrollment"),
        F.median("enrollment").alias("median_enrollment"),
        F.sum("enrollment").alias("total_enrollment"),
    )


# ---------------------------------------------------------------- entry points


def _kept(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return kept_studies(read_raw_records(spark, tables_dir), **options)


def organization_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organisation of a fresh load: studies, conditions, completion, date range."""
    return organization_summary(_kept(spark, tables_dir))


def phase_status_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies of a fresh load per phase and status, to see where trials stall."""
    return phase_status_matrix(_kept(spark, tables_dir))


def enrollment_by_phase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned enrollment of a fresh load per phase."""
    return enrollment_by_phase(_kept(spark, tables_dir))


def condition_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition of a fresh load: studies, coverage, completed and recruiting."""
    return condition_summary(_kept(spark, tables_dir))


def condition_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated studies of a fresh load per condition and start year."""
    return condition_by_year(_kept(spark, tables_dir))


def condition_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies sharing each pair of conditions."""
    return condition_cooccurrence(_kept(spark, tables_dir))


def duplicate_group_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly loaded studies sharing title and organisation with another study."""
    return duplicate_group_members(_kept(spark, tables_dir))


def title_variant_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of one organisation that differ only in case or spacing."""
    return title_variant_groups(_kept(spark, tables_dir))


def snapshot_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh load against the stored export: added, removed, changed or same."""
    new = _kept(spark, tables_dir, include_org=False, date_mode="strict")
    return snapshot_reconciliation(new, read_table(spark, tables_dir, "legacy_studies"))


def studies_by_age_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies of a fresh load per age group."""
    return studies_by_age_group(_kept(spark, tables_dir))


def sponsor_class_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies of a fresh load by organisation class and study type."""
    return sponsor_class_summary(_kept(spark, tables_dir))


def status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies per (stored status, new status) pair between the stored export and a fresh load."""
    new = _kept(spark, tables_dir, include_org=False, date_mode="strict")
    return status_transitions(new, read_table(spark, tables_dir, "legacy_studies"))


def condition_variant_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of condition names that are spelling variants of each other."""
    return condition_variant_clusters(_kept(spark, tables_dir))


def organization_variant_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of organisation names that are spelling or punctuation variants."""
    return organization_variant_clusters(_kept(spark, tables_dir))


# ------------------------------------------------------- result statements (DuckDB)

ORGANIZATION_SUMMARY_SQL = f"""WITH {loaded_ctes()},
o AS (SELECT org_name, count(*) AS n, count(*) FILTER (WHERE overall_status = 'COMPLETED') AS completed,
             min(start_date) AS first_start_date, max(start_date) AS last_start_date FROM studies GROUP BY org_name),
c AS (SELECT s.org_name, count(DISTINCT p.condition_name) AS k FROM studies s JOIN pairs p USING (study_key) GROUP BY s.org_name)
SELECT o.org_name, n AS number_of_studies, coalesce(k, 0) AS num_unique_conditions, completed,
       {pct_sql('completed', 'n')} AS completion_rate, first_start_date, last_start_date
FROM o LEFT JOIN c ON o.org_name IS NOT DISTINCT FROM c.org_name"""

CONDITION_SUMMARY_SQL = f"""WITH {loaded_ctes()}
SELECT p.condition_name, count(*) AS number_of_studies,
       {pct_sql('count(*)', '(SELECT count(*) FROM studies)')} AS coverage_percentage,
       count(*) FILTER (WHERE s.overall_status = 'COMPLETED') AS completed_studies,
       count(*) FILTER (WHERE s.overall_status = 'RECRUITING') AS recruiting_studies
FROM pairs p JOIN studies s USING (study_key) GROUP BY p.condition_name"""

CONDITION_BY_YEAR_SQL = f"""WITH {loaded_ctes()}
SELECT p.condition_name, CAST(year(s.start_date) AS INTEGER) AS year, count(*) AS number_of_studies,
       count(*) FILTER (WHERE s.overall_status = 'COMPLETED') AS completed
FROM pairs p JOIN studies s USING (study_key) WHERE s.start_date IS NOT NULL
GROUP BY p.condition_name, year(s.start_date)"""

CONDITION_COOCCURRENCE_SQL = f"""WITH {loaded_ctes()}
SELECT a.condition_name AS condition_a, b.condition_name AS condition_b, count(*) AS shared_studies
FROM pairs a JOIN pairs b ON a.study_key = b.study_key AND a.condition_name < b.condition_name
GROUP BY a.condition_name, b.condition_name"""

DUPLICATE_GROUP_MEMBERS_SQL = f"""WITH {loaded_ctes()}
SELECT study_key, brief_title, org_name, start_date, group_size FROM (
  SELECT *, count(*) OVER (PARTITION BY brief_title, org_name) AS group_size FROM studies) WHERE group_size > 1"""

TITLE_VARIANT_GROUPS_SQL = f"""WITH {loaded_ctes()}
SELECT folded_title, org_name, count(DISTINCT brief_title) AS variants, count(*) AS studies FROM (
  SELECT trim(regexp_replace(lower(brief_title), '[\\p{{Z}}\\t\\n\\x0b\\f\\r\\x1c-\\x1f\\x{{85}}]+', ' ', 'g')) AS folded_title,
         org_name, brief_title
  FROM studies WHERE brief_title IS NOT NULL AND org_name IS NOT NULL)
GROUP BY folded_title, org_name HAVING count(DISTINCT brief_title) > 1"""

SNAPSHOT_RECONCILIATION_SQL = f"""WITH {loaded_ctes(include_org=False, strict_dates=True)}
SELECT coalesce(n.study_key, o.study_key) AS study_key,
       CASE WHEN o.study_key IS NULL THEN 'added' WHEN n.study_key IS NULL THEN 'removed'
            WHEN n.brief_title IS NOT DISTINCT FROM o.brief_title AND n.overall_status IS NOT DISTINCT FROM o.overall_status
                 AND n.start_date IS NOT DISTINCT FROM o.start_date THEN 'same' ELSE 'changed' END AS change,
       o.overall_status AS legacy_status, n.overall_status AS new_status
FROM studies n FULL OUTER JOIN legacy_studies o ON n.study_key = o.study_key"""

STUDIES_BY_AGE_GROUP_SQL = f"""WITH {loaded_ctes()},
g AS (SELECT DISTINCT study_key, nullif(grp, '') AS age_group, overall_status, study_type FROM (
        SELECT study_key, overall_status, study_type,
               unnest(CASE WHEN standard_age IS NULL OR len(list_filter(regexp_split_to_array(standard_age, '[\\p{{Z}}\\t\\n\\x0b\\f\\r]+'), lambda x: x <> '')) = 0
                           THEN [NULL]
                           ELSE list_filter(regexp_split_to_array(standard_age, '[\\p{{Z}}\\t\\n\\x0b\\f\\r]+'), lambda x: x <> '') END) AS grp
        FROM studies))
SELECT age_group, count(*) AS number_of_studies, count(*) FILTER (WHERE overall_status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE study_type = 'INTERVENTIONAL') AS interventional,
       {pct_sql("count(*) FILTER (WHERE overall_status = 'COMPLETED')", 'count(*)')} AS completion_rate
FROM g GROUP BY age_group"""

SPONSOR_CLASS_SUMMARY_SQL = f"""WITH {loaded_ctes()}
SELECT org_class, study_type, count(*) AS number_of_studies,
       {pct_sql('count(*)', '(SELECT count(*) FROM studies)')} AS percentage,
       count(*) FILTER (WHERE overall_status = 'COMPLETED') AS completed,
       {pct_sql("count(*) FILTER (WHERE overall_status = 'COMPLETED')", 'count(*)')} AS completion_rate,
       {round1_sql("sum(DATE '2026-02-19' - start_date)", 'count(start_date)')} AS average_days_since_start
FROM studies GROUP BY org_class, study_type"""

STATUS_TRANSITIONS_SQL = f"""WITH {loaded_ctes(include_org=False, strict_dates=True)}
SELECT o.overall_status AS legacy_status, n.overall_status AS new_status, count(*) AS number_of_studies
FROM legacy_studies o JOIN studies n ON o.study_key = n.study_key
GROUP BY o.overall_status, n.overall_status"""

ENROLLMENT_BY_PHASE_SQL = f"""WITH {loaded_ctes()},
parts AS (SELECT study_key, regexp_replace(upper(part), '[\\s_]', '', 'g') AS p
          FROM (SELECT study_key, unnest(string_split(phase, '|')) AS part FROM studies) WHERE regexp_matches(part, '\\S')),
single AS (SELECT DISTINCT study_key, CASE WHEN p = 'EARLYPHASE1' THEN 'EARLY_PHASE1' WHEN regexp_full_match(p, 'PHASE[1-4]') THEN p ELSE 'OTHER' END AS phase
           FROM parts),
numbers AS (SELECT study_key, CASE WHEN regexp_full_match({strip_sql("enrollment")}, '[0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+')
                                   THEN try_cast(replace({strip_sql("enrollment")}, ',', '') AS INTEGER) END AS planned FROM studies)
SELECT coalesce(phase, 'NOT_SPECIFIED') AS phase, count(*) AS number_of_studies, count(planned) AS with_enrollment,
       median(planned) AS median_enrollment, sum(planned) AS total_enrollment
FROM numbers LEFT JOIN single USING (study_key) GROUP BY ALL"""
