"""The registry load joined with the posted versions: what is known of each study today.

Publishes linked tables: studies, their versions, and one row per condition,
intervention and site, plus the versions of trials that were never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.plans.sql_rules import strip_sql
from trialkit.plans.versions import VERSION_CTES, clean_name, version_date, version_status, versioned_tables
from trialkit.sources.snapshots import new_snapshot_id, publish_snapshot, read_snapshot, write_counted
from trialkit.sources.tables import output_root

SUMMARY = ("study_key", "brief_title", "org_name", "overall_status", "start_date", "completion_date", "num_versions", "conditions", "interventions", "countries")


def conformed_versions(versions: DataFrame) -> DataFrame:
    """Versions by the load's rules, with clean distinct intervention names and sites (``country`` is never null)."""
    names = F.transform("interventions", lambda x: clean_name(x["name"]))
    places = F.transform("locations", lambda x: F.struct(clean_name(x["country"]).alias("country"), clean_name(x["city"]).alias("city")))
    return versions.select(
        "record_id",
        "version_id",
        "posted_at",
        version_status(),
        version_date("start_date"),
        version_date("completion_date"),
        F.array_sort(F.array_distinct(F.array_compact(names))).alias("interventions"),
        F.array_distinct(F.filter(places, lambda x: x["country"].isNotNull())).alias("sites"),
    )


def current_studies(kept: DataFrame, versions: DataFrame) -> DataFrame:
    """Every kept study as its newest conformed version has it; a study without versions stays as it was loaded."""
    state = F.struct("overall_status", "start_date", "completion_date", "interventions", "sites")
    newest = versions.groupBy("record_id").agg(
        F.max_by(state, F.struct("posted_at", "version_id")).alias("version"), F.size(F.collect_set("posted_at")).cast("long").alias("num_versions")
    )
    posted = F.col("num_versions").isNotNull()
    none = F.array().cast("array<string>")
    return kept.join(newest, "record_id", "left").select(
        "study_key",
        "brief_title",
        "org_name",
        *[F.when(posted, F.col("version")[c]).otherwise(F.col(c)).alias(c) for c in ("overall_status", "start_date")],
        "version.completion_date",
        F.coalesce("num_versions", F.lit(0)).alias("num_versions"),
        F.array_sort(split_conditions("conditions")).alias("conditions"),
        F.coalesce("version.interventions", none).alias("interventions"),
        F.coalesce(F.array_sort(F.array_distinct("version.sites.country")), none).alias("countries"),
        "version.sites",
    )


def publish_current(kept: DataFrame, versions: DataFrame, root: str) -> DataFrame:
    """Publish all tables as one snapshot; return the studies with their lists."""
    spark, sid = kept.sparkSession, new_snapshot_id()
    stage = f"{root}/snapshots/{sid}"
    write_counted(kept, f"{stage}/kept_records")
    kept, conformed = spark.read.parquet(f"{stage}/kept_records"), conformed_versions(versions)
    write_counted(current_studies(kept, conformed), f"{stage}/current_studies")
    current = spark.read.parquet(f"{stage}/current_studies")
    tables = {
        "studies": current.drop("conditions", "interventions", "countries", "sites"),
        "versions": conformed.drop("interventions", "sites").join(kept.select("record_id", "study_key"), "record_id"),
        "conditions": current.select("study_key", F.explode("conditions").alias("condition_name")),
        "interventions": current.select("study_key", F.explode("interventions").alias("intervention")),
        "sites": current.select("study_key", F.inline("sites")),
        "unloaded_versions": versions.join(kept.select("record_id"), "record_id", "left_anti"),
    }
    publish_snapshot(spark, root, tables, snapshot_id=sid, already_written=("current_studies",))
    return read_snapshot(spark, root, "current_studies", sid).select(*SUMMARY)


# ---------------------------------------------------------------- entry points


def versioned_registry_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the registry with its posted versions; return each study's current state."""
    return publish_current(*versioned_tables(spark, tables_dir), f"{output_root(spark)}/registry_versioned")


# ------------------------------------------------------- result statements (DuckDB)

CURRENT_STUDIES_SQL = f"""WITH {VERSION_CTES},
posts AS (SELECT record_id, count(DISTINCT posted_at) AS num_versions FROM study_versions GROUP BY record_id),
names AS (SELECT study_key, list(condition_name ORDER BY condition_name) AS names FROM pairs GROUP BY study_key),
used AS (SELECT study_key, list(DISTINCT name ORDER BY name) AS names
         FROM (SELECT study_key, {strip_sql('lower(x.name)')} AS name FROM (SELECT study_key, unnest(interventions) AS x FROM current))
         WHERE name <> '' GROUP BY study_key),
places AS (SELECT study_key, list(DISTINCT name ORDER BY name) AS names
           FROM (SELECT study_key, {strip_sql('lower(x.country)')} AS name FROM (SELECT study_key, unnest(locations) AS x FROM current))
           WHERE name <> '' GROUP BY study_key)
SELECT s.study_key, s.brief_title, s.org_name,
       CASE WHEN c.study_key IS NULL THEN s.overall_status ELSE c.overall_status END AS overall_status,
       CASE WHEN c.study_key IS NULL THEN s.start_date ELSE c.start_date END AS start_date,
       c.completion_date, coalesce(p.num_versions, 0) AS num_versions,
       coalesce(n.names, []) AS conditions, coalesce(u.names, []) AS interventions, coalesce(l.names, []) AS countries
FROM studies s LEFT JOIN current c USING (study_key) LEFT JOIN posts p ON p.record_id = s.record_id
LEFT JOIN names n ON n.study_key = s.study_key LEFT JOIN used u ON u.study_key = s.study_key LEFT JOIN places l ON l.study_key = s.study_key"""
