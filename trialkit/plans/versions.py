"""Jobs over the versions of trials that the registry posted: history, date audit, durations, interventions, countries.

A version says what the registry knew of a trial on the day it was posted.  The
history job keeps every change; all others take each loaded study's current
version, the one posted last for the record that the load kept.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.functions.dates import last_possible_day, lenient_date
from trialkit.functions.numbers import pct, round_ratio
from trialkit.functions.statuses import map_status
from trialkit.functions.text import null_tokens_to_null, strip_unicode
from trialkit.plans.loading import kept_studies
from trialkit.plans.settings import REFERENCE_DATE
from trialkit.plans.sql_rules import NULL_TOKENS_SQL, lenient_date_sql, loaded_ctes, map_status_sql, pct_sql, round1_sql, strip_sql
from trialkit.sources.tables import read_raw_records, read_table

COMPLETED = "COMPLETED"


def version_status() -> Column:
    """A version's status by the load's rules."""
    return map_status(null_tokens_to_null("overall_status")).alias("overall_status")


def version_date(name: str) -> Column:
    """A version's date by the load's rules."""
    return lenient_date(null_tokens_to_null(name)).alias(name)


def version_history(versions: DataFrame) -> DataFrame:
    """What status and dates held from when to when, one row per change of a record.

    Of versions posted at the same moment the last to arrive counts.  One
    partitioning by record serves all steps.
    """
    by_record = Window.partitionBy("record_id")
    arrival, posted = by_record.orderBy("posted_at", "version_id"), by_record.orderBy("posted_at")
    state = F.struct("overall_status", "start_date", "completion_date")
    read = versions.select("record_id", "version_id", "posted_at", version_status(), version_date("start_date"), version_date("completion_date"))
    last = read.withColumn("next", F.lead("posted_at").over(arrival)).where(~F.col("next").eqNullSafe(F.col("posted_at")))
    changes = last.withColumn("before", F.lag(state).over(posted)).where(~state.eqNullSafe(F.col("before")))
    valid_to = F.lead("posted_at").over(posted)
    return changes.select(
        "record_id",
        F.row_number().over(posted).alias("version_no"),
        F.col("posted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "overall_status",
        "start_date",
        "completion_date",
    )


def current_versions(kept: DataFrame, versions: DataFrame, study_columns: list[str], version_columns: list[str]) -> DataFrame:
    """Loaded studies with ``version_columns`` (raw) of their current version; studies without a version are left out."""
    newest = F.max_by(F.struct(*version_columns), F.struct("posted_at", "version_id")).alias("version")
    latest = versions.groupBy("record_id").agg(newest)
    return kept.select("record_id", *study_columns).join(latest, "record_id").select(*study_columns, "version.*")


def completion_date_audit(kept: DataFrame, versions: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Studies whose dates contradict each other or their status, with the issues found.

    A date given as a month or year may be any of its days, so an end counts as
    before the start only if no choice of days puts it right.
    """
    raw = current_versions(kept, versions, ["study_key"], ["overall_status", "start_date", "completion_date"])
    dated = raw.select("study_key", version_status(), version_date("start_date"), version_date("completion_date"), last_possible_day("completion_date").alias("latest_end"))
    completed = F.col("overall_status") == COMPLETED
    issues = F.array_compact(
        F.array(
            F.when(completed & F.col("completion_date").isNull(), "completed_without_end"),
            F.when(F.col("latest_end") < F.col("start_date"), "end_before_start"),
            F.when((F.col("start_date") > F.lit(as_of)) | (completed & (F.col("completion_date") > F.lit(as_of))), "future_date"),
        )
    )
    return dated.withColumn("issues", issues).where(F.size("issues") > 0).drop("latest_end")


def trial_durations(kept: DataFrame, versions: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Days from start to completion of completed trials, by phase and start year."""
    raw = current_versions(kept, versions, ["study_key", "phase"], ["overall_status", "start_date", "completion_date"])
    ended = raw.select("phase", version_status(), version_date("start_date"), version_date("completion_date")).where(
        (F.col("overall_status") == COMPLETED) & (F.col("start_date") <= F.col("completion_date")) & (F.col("completion_date") <= F.lit(as_of))
    )
    days = ended.select("phase", F.year("start_date").alias("start_year"), F.datediff("completion_date", "start_date").alias("days"))
    return days.groupBy("phase", "start_year").agg(
        F.count("days").alias("number_of_studies"),
        round_ratio(F.sum("days"), F.count("days"), 1).alias("average_days"),
        F.median("days").alias("median_days"),
        F.max("days").cast("long").alias("longest_days"),
    )


def clean_name(text: Column) -> Column:
    """Lower case without outer white space; null if nothing is left."""
    return F.nullif(strip_unicode(F.lower(text)), F.lit(""))


def intervention_completion_rates(kept: DataFrame, versions: DataFrame) -> DataFrame:
    """Studies per intervention name and how many of them completed."""
    current = current_versions(kept, versions, ["study_key"], ["overall_status", "interventions"])
    names = F.array_distinct(F.array_compact(F.transform("interventions", lambda x: clean_name(x["name"]))))
    listed = current.select(version_status(), F.explode(names).alias("intervention"))
    counts = listed.groupBy("intervention").agg(
        F.count(F.lit(1)).alias("number_of_studies"), F.count_if(F.col("overall_status") == COMPLETED).alias("completed")
    )
    return counts.withColumn("completion_rate", pct("completed", "number_of_studies"))


def trials_by_country(kept: DataFrame, versions: DataFrame) -> DataFrame:
    """Studies with a site in each country, the cities there and the completion rate.

    A study's sites are sorted, and only its first site of a country counts the
    study, so one pass gives both studies and cities without distinct counts.
    """
    current = current_versions(kept, versions, ["study_key"], ["overall_status", "locations"])
    place = F.transform("locations", lambda x: F.struct(clean_name(x["country"]).alias("country"), clean_name(x["city"]).alias("city")))
    sites = current.select(version_status(), F.array_sort(F.array_distinct(F.filter(place, lambda x: x["country"].isNotNull()))).alias("sites"))
    placed = sites.where(F.size("sites") > 0)
    total = placed.select(F.count(F.lit(1))).scalar()
    each = placed.select("overall_status", "sites", F.posexplode("sites").alias("i", "site"))
    new = (F.col("i") == 0) | (F.get("sites", F.col("i") - 1)["country"] != F.col("site.country"))
    cities = each.groupBy("site.country", "site.city").agg(
        F.count_if(new).alias("studies"), F.count_if(new & (F.col("overall_status") == COMPLETED)).alias("completed")
    )
    countries = cities.groupBy("country").agg(
        F.sum("studies").alias("number_of_studies"), F.count("city").alias("num_cities"), F.sum("completed").alias("completed")
    )
    return countries.select(
        "country",
        "number_of_studies",
        pct("number_of_studies", total).alias("percentage"),
        "num_cities",
        pct("completed", "number_of_studies").alias("completion_rate"),
    )


# ---------------------------------------------------------------- entry points


def versioned_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept studies of a fresh load, and the posted versions."""
    return kept_studies(read_raw_records(spark, tables_dir)), read_table(spark, tables_dir, "study_versions")


def version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of every trial with posted versions."""
    return version_history(read_table(spark, tables_dir, "study_versions"))


def completion_date_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded studies with contradictory, missing or future dates."""
    return completion_date_audit(*versioned_tables(spark, tables_dir))


def trial_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long completed trials lasted, by phase and start year."""
    return trial_durations(*versioned_tables(spark, tables_dir))


def intervention_completion_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion rate of every intervention."""
    return intervention_completion_rates(*versioned_tables(spark, tables_dir))


def trials_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of loaded studies over countries."""
    return trials_by_country(*versioned_tables(spark, tables_dir))


# ------------------------------------------------------- result statements (DuckDB)

VERSION_CTES = f"""{loaded_ctes()},
read AS (SELECT record_id, version_id, posted_at, interventions, locations,
                CASE WHEN overall_status IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {map_status_sql('overall_status')} END AS overall_status,
                {lenient_date_sql('start_date')} AS start_date, {lenient_date_sql('completion_date')} AS completion_date
         FROM study_versions),
current AS (SELECT s.study_key, s.phase, r.* EXCLUDE (record_id)
            FROM studies s JOIN read r USING (record_id)
            QUALIFY row_number() OVER (PARTITION BY s.study_key ORDER BY r.posted_at DESC, r.version_id DESC) = 1)"""

VERSION_HISTORY_SQL = f"""WITH {VERSION_CTES},
last AS (SELECT *, concat_ws('|', coalesce(overall_status, '-'), coalesce(start_date::VARCHAR, '-'), coalesce(completion_date::VARCHAR, '-')) AS state
         FROM read QUALIFY row_number() OVER (PARTITION BY record_id, posted_at ORDER BY version_id DESC) = 1),
changes AS (SELECT * FROM last QUALIFY lag(state) OVER (PARTITION BY record_id ORDER BY posted_at) IS DISTINCT FROM state)
SELECT record_id, row_number() OVER w AS version_no, posted_at AS valid_from, lead(posted_at) OVER w AS valid_to,
       lead(posted_at) OVER w IS NULL AS is_current, overall_status, start_date, completion_date
FROM changes WINDOW w AS (PARTITION BY record_id ORDER BY posted_at)"""

TRIAL_DURATIONS_SQL = f"""WITH {VERSION_CTES}
SELECT phase, year(start_date) AS start_year, count(*) AS number_of_studies,
       {round1_sql('sum(completion_date - start_date)', 'count(*)')} AS average_days,
       median(completion_date - start_date) AS median_days, max(completion_date - start_date) AS longest_days
FROM current WHERE overall_status = 'COMPLETED' AND start_date <= completion_date AND completion_date <= DATE '2026-02-19'
GROUP BY ALL"""

INTERVENTION_COMPLETION_RATES_SQL = f"""WITH {VERSION_CTES},
listed AS (SELECT DISTINCT study_key, overall_status, {strip_sql('lower(x.name)')} AS intervention
           FROM (SELECT study_key, overall_status, unnest(interventions) AS x FROM current))
SELECT intervention, count(*) AS number_of_studies, count(*) FILTER (WHERE overall_status = 'COMPLETED') AS completed,
       {pct_sql("count(*) FILTER (WHERE overall_status = 'COMPLETED')", 'count(*)')} AS completion_rate
FROM listed WHERE intervention <> '' GROUP BY intervention"""

TRIALS_BY_COUNTRY_SQL = f"""WITH {VERSION_CTES},
sites AS (SELECT study_key, overall_status, {strip_sql('lower(x.country)')} AS country, nullif({strip_sql('lower(x.city)')}, '') AS city
          FROM (SELECT study_key, overall_status, unnest(locations) AS x FROM current)),
placed AS (SELECT * FROM sites WHERE country <> '')
SELECT country, count(DISTINCT study_key) AS number_of_studies,
       {pct_sql('count(DISTINCT study_key)', '(SELECT count(DISTINCT study_key) FROM placed)')} AS percentage,
       count(DISTINCT city) AS num_cities,
       {pct_sql("count(DISTINCT study_key) FILTER (WHERE overall_status = 'COMPLETED')", 'count(DISTINCT study_key)')} AS completion_rate
FROM placed GROUP BY country"""
