"""Mending the stored tables: broken study fields, repeated conditions and dangling links.

Fields are restored from the raw registry, whose records are found by the key
that the stored studies were loaded under.  The repaired tables are published
together as one snapshot and audited; the old ones are only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.statuses import TABLE_ALLOWED_STATUSES, is_valid_status
from trialkit.functions.text import strip_unicode
from trialkit.plans.analytics import stored_tables
from trialkit.plans.constraints import LENGTH_LIMITS
from trialkit.plans.loading import kept_studies
from trialkit.plans.quality import quality_audit_report
from trialkit.plans.sql_rules import ALLOWED_STATUSES_SQL, loaded_ctes, strip_sql
from trialkit.sources.snapshots import new_snapshot_id, publish_snapshot, read_snapshot, write_counted
from trialkit.sources.tables import output_root, read_raw_records

PHASE_WIDTH = dict(LENGTH_LIMITS)["phase"]
REPAIRED_COLUMNS = ("brief_title", "org_name", "overall_status", "phase")


def damaged(column: str, value: Column) -> Column:
    """Whether the stored tables may not hold ``value`` in ``column``; never null."""
    if column == "overall_status":
        return ~is_valid_status(value, TABLE_ALLOWED_STATUSES)
    if column == "phase":
        return F.coalesce(F.length(value) > PHASE_WIDTH, F.lit(False))
    return F.coalesce(value == "", F.lit(True))


def repair_studies(studies: DataFrame, loaded: DataFrame) -> DataFrame:
    """``studies`` with damaged fields taken from the ``loaded`` study of the same key where that one is sound.

    ``restored`` and ``unresolved`` list the columns replaced and those still damaged.
    """
    source = loaded.select("study_key", F.struct(*REPAIRED_COLUMNS).alias("source"))
    both = studies.join(source, "study_key", "left")
    broken = {c: damaged(c, F.col(c)) for c in REPAIRED_COLUMNS}
    mended = {c: broken[c] & F.col("source").isNotNull() & ~damaged(c, F.col("source")[c]) for c in REPAIRED_COLUMNS}

    def named(conditions: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*[F.when(conditions[c], c) for c in sorted(conditions)]))

    values = {c: F.when(mended[c], F.col("source")[c]).otherwise(F.col(c)) for c in REPAIRED_COLUMNS}
    return both.select(
        *[values[c].alias(c) if c in values else F.col(c) for c in studies.columns],
        named(mended).alias("restored"),
        named({c: broken[c] & ~mended[c] for c in REPAIRED_COLUMNS}).alias("unresolved"),
    )


def merged_conditions(conditions: DataFrame) -> DataFrame:
    """Each clean name with its smallest id, and all ids it had (``merged_ids``)."""
    clean = conditions.select("condition_id", strip_unicode(F.lower("condition_name")).alias("condition_name"))
    return clean.groupBy("condition_name").agg(F.min("condition_id").alias("condition_id"), F.collect_set("condition_id").alias("merged_ids"))


def judged_links(links: DataFrame, studies: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each distinct link by merged condition id, how many rows stood for it, and why it is broken (null if it is not).

    Rows are counted before the joins, so a link stored very often is one row there.
    """
    ids = conditions.select(F.explode("merged_ids").alias("condition_id"), F.col("condition_id").alias("merged_id"))
    counted = links.groupBy("study_key", "condition_id").agg(F.count(F.lit(1)).alias("rows"))
    known = counted.join(studies.select("study_key", F.lit(True).alias("has_study")), "study_key", "left").join(ids, "condition_id", "left")
    reason = F.when(F.col("has_study").isNull(), "missing_study").when(F.col("merged_id").isNull(), "missing_condition")
    moved = known.select("study_key", F.coalesce("merged_id", "condition_id").alias("condition_id"), reason.alias("reason"), "rows")
    return moved.groupBy("study_key", "condition_id", "reason").agg(F.sum("rows").alias("rows"))


def publish_repaired(studies: DataFrame, conditions: DataFrame, links: DataFrame, loaded: DataFrame, root: str) -> DataFrame:
    """Publish the repaired tables and the dropped links, audit them, and return the studies with their condition names."""
    spark, sid = studies.sparkSession, new_snapshot_id()
    stage = f"{root}/snapshots/{sid}"
    write_counted(merged_conditions(conditions), f"{stage}/merged_conditions")
    merged = spark.read.parquet(f"{stage}/merged_conditions")
    write_counted(judged_links(links, studies, merged), f"{stage}/judged_links")
    judged = spark.read.parquet(f"{stage}/judged_links")
    sound = F.col("reason").isNull()
    dropped = judged.where(~sound | (F.col("rows") > 1)).select(
        "study_key", "condition_id", F.coalesce("reason", F.lit("repeated")).alias("reason"), F.when(sound, F.col("rows") - 1).otherwise(F.col("rows")).alias("rows")
    )
    tables = {
        "studies": repair_studies(studies, loaded),
        "conditions": merged.select("condition_id", "condition_name"),
        "study_conditions": judged.where(sound).select("study_key", "condition_id"),
        "dropped_links": dropped,
    }
    publish_snapshot(spark, root, tables, snapshot_id=sid)
    repaired, names, kept = (read_snapshot(spark, root, name, sid) for name in ("studies", "conditions", "study_conditions"))
    quality_audit_report(spark, repaired, names, kept, out_dir=f"{root}/audits/{sid}")
    linked = kept.join(names, "condition_id").groupBy("study_key").agg(F.array_sort(F.collect_list("condition_name")).alias("conditions"))
    return repaired.join(linked, "study_key", "left").select(
        "study_key", *REPAIRED_COLUMNS, "restored", "unresolved", F.coalesce("conditions", F.array().cast("array<string>")).alias("conditions")
    )


# ---------------------------------------------------------------- entry points


def repair_stored_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored tables from the raw registry; return each study after repair."""
    loaded = kept_studies(read_raw_records(spark, tables_dir), include_org=False, date_mode="strict")
    return publish_repaired(*stored_tables(spark, tables_dir), loaded, f"{output_root(spark)}/repaired")


# ------------------------------------------------------- result statements (DuckDB)


def _damaged_sql(column: str, value: str) -> str:
    if column == "overall_status":
        return f"({value} IS NULL OR {value} NOT IN ({ALLOWED_STATUSES_SQL}))"
    return f"coalesce(length({value}) > {PHASE_WIDTH}, false)" if column == "phase" else f"(coalesce({value}, '') = '')"


def _listed_sql(test: str) -> str:
    """Names of the columns that pass ``test``, where ``{old}`` and ``{new}`` say whether either value is damaged."""
    tests = {c: test.format(old=_damaged_sql(c, f"o.{c}"), new=_damaged_sql(c, f"s.{c}")) for c in sorted(REPAIRED_COLUMNS)}
    return "list_filter([" + ", ".join(f"CASE WHEN {t} THEN '{c}' END" for c, t in tests.items()) + "], lambda x: x IS NOT NULL)"


_MENDED = "{old} AND s.study_key IS NOT NULL AND NOT {new}"
_VALUES_SQL = ", ".join(
    f"CASE WHEN {_MENDED.format(old=_damaged_sql(c, f'o.{c}'), new=_damaged_sql(c, f's.{c}'))} THEN s.{c} ELSE o.{c} END AS {c}" for c in REPAIRED_COLUMNS
)

REPAIRED_STUDIES_SQL = f"""WITH {loaded_ctes(include_org=False, strict_dates=True)},
linked AS (SELECT study_key, list(DISTINCT name ORDER BY name) AS names
           FROM legacy_links JOIN (SELECT condition_id, {strip_sql('lower(condition_name)')} AS name FROM legacy_conditions) USING (condition_id)
           GROUP BY study_key)
SELECT o.study_key, {_VALUES_SQL}, {_listed_sql(_MENDED)} AS restored,
       {_listed_sql("{old} AND NOT (s.study_key IS NOT NULL AND NOT {new})")} AS unresolved, coalesce(names, []) AS conditions
FROM legacy_studies o LEFT JOIN studies s USING (study_key) LEFT JOIN linked l ON l.study_key = o.study_key"""
