"""How long trials run: completion curves per phase, and the number of trials running on any day.

Both take each loaded study's current version.  Trials that have ended count with their
dates; all others are still running, and what is known of them is that they have lasted
until today.  Leaving them out would make trials look shorter than they are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.plans.profiles import single_phases
from trialkit.plans.settings import REFERENCE_DATE
from trialkit.plans.versions import COMPLETED, VERSION_CTES, current_versions, version_date, version_status, versioned_tables

ENDED = (COMPLETED, "TERMINATED", "WITHDRAWN")


def trial_lifetimes(kept: DataFrame, versions: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Studies with their start, their end (null while they run), and whether they completed.

    Studies that start in the future or on no known day are left out, and so are
    ended ones whose end is missing, before the start or in the future.
    """
    raw = current_versions(kept, versions, ["study_key", "phase"], ["overall_status", "start_date", "completion_date"])
    dated = raw.select("study_key", "phase", version_status(), version_date("start_date"), version_date("completion_date"))
    ended = F.coalesce(F.col("overall_status").isin(*ENDED), F.lit(False))
    known = ~ended | F.coalesce(F.col("completion_date").between(F.col("start_date"), F.lit(as_of)), F.lit(False))
    return dated.where((F.col("start_date") <= F.lit(as_of)) & known).select(
        "study_key",
        "phase",
        "start_date",
        F.when(ended, F.col("completion_date")).alias("end_date"),
        F.coalesce(F.col("overall_status") == COMPLETED, F.lit(False)).alias("completed"),
    )


def completion_survival(lifetimes: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Kaplan-Meier curve of each phase: the share of trials not completed after so many days.

    Trials are counted by phase and day first; the sums run over those counts, of
    which a phase has no more than the calendar has days.
    """
    days = F.datediff(F.coalesce("end_date", F.lit(as_of)), "start_date")
    counts = (
        lifetimes.select(F.explode(single_phases()).alias("phase"), days.alias("days"), "completed")
        .groupBy("phase", "days")
        .agg(F.count(F.lit(1)).alias("trials"), F.count_if("completed").alias("completed"))
    )
    by_phase = Window.partitionBy("phase")
    at_risk = F.sum("trials").over(by_phase.orderBy(F.desc("days")))
    steps = counts.withColumn("at_risk", at_risk).where(F.col("completed") > 0)
    left = F.product(1 - F.col("completed") / F.col("at_risk")).over(by_phase.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("phase", "days", "at_risk", "completed", left.alias("open_share"))


def active_trials(lifetimes: DataFrame) -> DataFrame:
    """Trials started, ended and running on every day on which some start or end.

    The running sum is taken within each year; what ran before it comes from one sum a year.
    """
    events = lifetimes.select(F.explode(F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("up")), F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("up")))).alias("event")).select("event.*")
    days = events.where(F.col("day").isNotNull()).groupBy("day").agg(F.count_if(F.col("up") > 0).alias("started"), F.count_if(F.col("up") < 0).alias("ended"))
    days = days.withColumn("year", F.year("day"))
    change = F.col("started") - F.col("ended")
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = days.groupBy("year").agg(F.sum(change).alias("change"))
    years = years.select("year", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    in_year = F.sum(change).over(Window.partitionBy("year").orderBy("day"))
    return days.withColumn("in_year", in_year).join(F.broadcast(years), "year").select("day", "started", "ended", (F.col("in_year") + F.col("carried")).alias("running"))


# ---------------------------------------------------------------- entry points


def completion_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long trials of each phase take to complete, allowing for those still running."""
    return completion_survival(trial_lifetimes(*versioned_tables(spark, tables_dir)))


def active_trials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trials running on any day."""
    return active_trials(trial_lifetimes(*versioned_tables(spark, tables_dir)))


# ------------------------------------------------------- result statements (DuckDB)

LIFETIME_CTES = f"""{VERSION_CTES},
lifetimes AS (SELECT study_key, phase, start_date, overall_status IS NOT DISTINCT FROM 'COMPLETED' AS completed,
                     CASE WHEN overall_status IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN') THEN completion_date END AS end_date
              FROM current
              WHERE start_date <= DATE '2026-02-19'
                AND (coalesce(overall_status, '') NOT IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN')
                     OR completion_date BETWEEN start_date AND DATE '2026-02-19'))"""

COMPLETION_SURVIVAL_SQL = f"""WITH {LIFETIME_CTES},
parts AS (SELECT study_key, upper(regexp_replace(unnest(string_split(coalesce(phase, ''), '|')), '[\\s_]', '', 'g')) AS part FROM lifetimes),
named AS (SELECT DISTINCT study_key, CASE WHEN part = 'EARLYPHASE1' THEN 'EARLY_PHASE1' WHEN regexp_matches(part, '^PHASE[1-4]$') THEN part ELSE 'OTHER' END AS phase
          FROM parts WHERE part <> ''),
single AS (SELECT coalesce(n.phase, 'NOT_SPECIFIED') AS phase, coalesce(end_date, DATE '2026-02-19') - start_date AS days, completed
           FROM lifetimes l LEFT JOIN named n USING (study_key)),
steps AS (SELECT a.phase, a.days, (SELECT count(*) FROM single b WHERE b.phase = a.phase AND b.days >= a.days) AS at_risk, count(*) AS completed
          FROM single a WHERE completed GROUP BY a.phase, a.days)
SELECT phase, days, at_risk, completed, product(1 - completed / at_risk) OVER (PARTITION BY phase ORDER BY days) AS open_share FROM steps"""

ACTIVE_TRIALS_SQL = f"""WITH {LIFETIME_CTES},
days AS (SELECT start_date AS day FROM lifetimes UNION SELECT end_date FROM lifetimes WHERE end_date IS NOT NULL)
SELECT day, count(*) FILTER (WHERE start_date = day) AS started, count(*) FILTER (WHERE end_date = day) AS ended,
       count(*) FILTER (WHERE start_date <= day AND (end_date IS NULL OR end_date > day)) AS running
FROM days, lifetimes GROUP BY day"""
