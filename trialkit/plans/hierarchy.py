"""Condition names from broad to narrow: 'asthma' is broader than 'severe asthma in adults'.

A name is broader than another if its words are some, but not all, of the other's.  Each
set of words is filed under its rarest word and looked up by every word of the longer
names, so common words such as 'disease' bring few sets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.operators.lineage import checkpoint
from trialkit.plans.loading import kept_studies, study_condition_pairs
from trialkit.plans.sql_rules import loaded_ctes
from trialkit.sources.tables import read_raw_records


def distinct_words(name: str) -> Column:
    """Sorted runs of letters and digits."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _within(words: Column, other: Column) -> Column:
    """Whether ``other`` has all of ``words`` and more."""
    return (F.size(words) < F.size(other)) & (F.size(F.array_except(words, other)) == 0)


def contained_sets(sets: DataFrame) -> DataFrame:
    """All pairs of distinct sets in which ``other`` has all of ``words`` and more."""
    listed = sets.select("words", F.explode("words").alias("word"))
    frequency = listed.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    filed = listed.join(frequency, "word").groupBy("words").agg(F.min(F.struct("sets", "word"))["word"].alias("word"))
    candidates = listed.withColumnRenamed("words", "other").join(filed, "word")
    return candidates.where(_within(F.col("words"), F.col("other"))).select("words", "other")


def condition_hierarchy(pairs: DataFrame) -> DataFrame:
    """Every condition name of ``pairs`` (study_key, condition_name) with its closest broader names and studies.

    ``with_narrower`` also counts the studies of all narrower names, each study once.
    Names of the same words, and names without any, are not related.
    """
    counts = pairs.groupBy("condition_name").agg(F.count(F.lit(1)).alias("number_of_studies"))
    names = checkpoint(counts.withColumn("words", distinct_words("condition_name")))
    contained = checkpoint(contained_sets(names.select("words").distinct()))

    closest = F.filter("sets", lambda x: ~F.exists("sets", lambda other: _within(x, other)))
    above = contained.groupBy("other").agg(F.collect_list("words").alias("sets")).select("other", F.explode(closest).alias("words"))
    named = names.select("words", F.col("condition_name").alias("broad"))
    broader = above.join(named, "words").groupBy("other").agg(F.array_sort(F.collect_list("broad")).alias("broader"))

    narrow = names.select("condition_name", F.col("words").alias("other"))
    climbs = contained.join(named, "words").join(narrow, "other").select("condition_name", "broad")
    listed = pairs.join(climbs, "condition_name").select("study_key", F.col("broad").alias("condition_name"))
    totals = listed.unionByName(pairs).distinct().groupBy("condition_name").agg(F.count(F.lit(1)).alias("with_narrower"))
    return (
        names.join(broader, names.words == broader.other, "left")
        .join(totals, "condition_name")
        .select("condition_name", F.coalesce("broader", F.array().cast("array<string>")).alias("broader"), "number_of_studies", "with_narrower")
    )


def condition_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conditions of a fresh load from broad to narrow."""
    pairs = study_condition_pairs(kept_studies(read_raw_records(spark, tables_dir)))
    return condition_hierarchy(checkpoint(pairs.select("study_key", "condition_name")))


# ------------------------------------------------------- result statement (DuckDB)

CONDITION_HIERARCHY_SQL = f"""WITH {loaded_ctes()},
names AS (SELECT condition_name, list_distinct(regexp_extract_all(condition_name, '[\\p{{L}}\\p{{Nd}}]+')) AS words, count(*) AS number_of_studies
          FROM pairs GROUP BY condition_name),
above AS (SELECT n.condition_name, b.condition_name AS broad, b.words
          FROM names n JOIN names b ON len(b.words) BETWEEN 1 AND len(n.words) - 1 AND list_has_all(n.words, b.words)),
closest AS (SELECT condition_name, list(broad ORDER BY broad) AS broader FROM above a
            WHERE NOT EXISTS (SELECT 1 FROM above o WHERE o.condition_name = a.condition_name AND len(o.words) > len(a.words) AND list_has_all(o.words, a.words))
            GROUP BY condition_name),
listed AS (SELECT study_key, condition_name FROM pairs UNION SELECT study_key, broad FROM pairs JOIN above USING (condition_name)),
totals AS (SELECT condition_name, count(*) AS with_narrower FROM listed GROUP BY condition_name)
SELECT condition_name, coalesce(broader, []) AS broader, number_of_studies, with_narrower
FROM names LEFT JOIN closest USING (condition_name) JOIN totals USING (condition_name)"""
