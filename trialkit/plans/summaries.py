"""Summaries of the stored studies, kept current as registry extracts are merged.

Merging an extract changes few studies.  Each change takes what the old record
counted out of the summaries and puts in what the new one counts, so a merge costs
as much as the extract is large, however many studies are stored.  A condition or an
organisation is there as long as its number of studies is above zero.

All extracts that have not been merged yet are merged in one pass, in the order in
which they arrived: for every study, the records of one extract after the other are
compared with the smallest record so far.

State is only added to.  A merge writes its winning records, its changes to the
summaries and the totals after each extract to a new folder; one row in the log
then makes that folder count.  A run that stops before leaves a folder that nobody
reads, and the next run merges the same extracts again.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.operators.dedup import keep_first
from trialkit.plans.loading import conform_studies, fingerprint
from trialkit.plans.versions import COMPLETED
from trialkit.sources.tables import literal_rows, null_raw_tokens, output_root, read_if_present, read_table

MERGE_LOG = "_merges"
# Every so many merges the whole state is written anew, so readers never open more folders than that.
MERGES_TO_REWRITE = 10
TOTALS = ("number_of_studies", "completed", "num_organizations", "num_conditions", "no_conditions")


def _counted_in(facts: str) -> Column:
    """The summary groups that a study counts in, as (kind, name, detail)."""
    f = F.col(facts)

    def group(kind, name, detail=None):
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"), (F.lit(None).cast("string") if detail is None else detail).alias("detail"))

    conditions = F.transform(f["conditions"], lambda c: group("condition", c))
    organization = F.when(f["org_name"].isNotNull(), F.array(group("organization", f["org_name"]))).otherwise(F.array())
    return F.concat(F.array(group("type and phase", f["study_type"], f["phase"])), conditions, organization)


def _merged(spark: SparkSession, root: str) -> tuple[list[str], int, DataFrame | None]:
    """Folders whose sum is the current state, the number of merges, and the totals after every merged extract."""
    log = read_if_present(spark, f"{root}/{MERGE_LOG}")
    if log is None:
        return [], 0, None
    merges = log.orderBy("version").collect()  # one row a merge
    whole = max((i for i, m in enumerate(merges) if m["whole"]), default=0)
    return [m["folder"] for m in merges[whole:]], merges[-1]["version"], spark.read.parquet(*[f"{m['folder']}/totals" for m in merges])


def stored_studies(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The kept record of each study: study_key, record_id, facts."""
    return keep_first(spark.read.parquet(*[f"{f}/winners" for f in folders]), "study_key", "record_id")


def stored_groups(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Current summary groups (kind, name, detail) with their studies and completed studies."""
    changes = spark.read.parquet(*[f"{f}/groups" for f in folders]).groupBy("kind", "name", "detail")
    return changes.agg(F.sum("studies").alias("studies"), F.sum("completed").alias("completed")).where("studies > 0")


def _changes(raw: DataFrame, pending: DataFrame, known: DataFrame | None) -> DataFrame:
    """One row for each time an extract gives a study its first or an earlier record: step, record_id, facts, old."""
    # From here on an extract goes by its place in the order.
    records = raw.join(pending.select("extract_id", "step"), "extract_id").drop("extract_id").withColumnRenamed("step", "extract_id")
    studies = conform_studies(keep_first(fingerprint(null_raw_tokens(records)), ["study_key", "extract_id"], "record_id"))
    facts = F.struct(
        "study_type",
        "phase",
        "org_name",
        F.coalesce(F.col("overall_status") == COMPLETED, F.lit(False)).alias("completed"),
        split_conditions("conditions").alias("conditions"),
    )
    offered = studies.select("study_key", F.col("extract_id").alias("step"), "record_id", facts.alias("facts"))
    if known is not None:
        touched = known.join(offered.select("study_key").distinct(), "study_key", "left_semi")
        offered = offered.unionByName(touched.select("study_key", F.lit(0).cast("long").alias("step"), "record_id", "facts"))
    in_order = Window.partitionBy("study_key").orderBy("step")
    least = F.min("record_id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    won = offered.withColumn("least", least).where("least is null or record_id < least").drop("least")
    return won.withColumn("old", F.lag("facts").over(in_order)).where("step > 0")


def _totals(steps: DataFrame, changes: DataFrame, nets: DataFrame, groups: DataFrame | None, last: dict[str, int]) -> DataFrame:
    """The totals after each pending extract, from the changes alone."""
    sign = lambda test: F.sum(F.when(F.expr(f"facts.{test}"), 1).otherwise(0) - F.when(F.expr(f"old.{test}"), 1).otherwise(0))
    per_step = changes.groupBy("step").agg(
        F.count_if(F.col("old").isNull()).alias("number_of_studies"),
        sign("completed").alias("completed"),
        F.sum(F.when(F.size("facts.conditions") == 0, 1).otherwise(0) - F.when(F.size("old.conditions") == 0, 1).otherwise(0)).alias("no_conditions"),
    )
    counted = nets.where("kind <> 'type and phase'").select("kind", "name", "step", "studies")
    if groups is not None:
        names = counted.select("kind", "name").distinct()
        counted = counted.unionByName(groups.join(names, ["kind", "name"], "left_semi").select("kind", "name", F.lit(0).cast("long").alias("step"), "studies"))
    now = F.sum("studies").over(Window.partitionBy("kind", "name").orderBy("step"))
    there = counted.withColumn("now", now).withColumn("before", F.col("now") - F.col("studies")).where("step > 0")
    appeared = F.when((F.col("now") > 0) & (F.col("before") == 0), 1).when((F.col("now") == 0) & (F.col("before") > 0), -1).otherwise(0)
    distinct = there.groupBy("step").agg(
        F.sum(F.when(F.col("kind") == "organization", appeared)).alias("num_organizations"),
        F.sum(F.when(F.col("kind") == "condition", appeared)).alias("num_conditions"),
    )
    # One row an extract from here on.
    so_far = Window.orderBy("step")
    running = [(F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far) + last[c]).cast("long").alias(c) for c in TOTALS]
    return steps.join(per_step, "step", "left").join(distinct, "step", "left").select("extract_id", "step", *running)


def merge_extracts(spark: SparkSession, raw: DataFrame, extracts: DataFrame, root: str) -> DataFrame | None:
    """Merge the extracts that are not merged yet; return the totals after every extract merged so far, or None.

    ``extracts`` has one row an extract.  They count in the order of ``received_at`` and
    ``extract_id``; raw records of other extracts are left out.
    """
    folders, version, totals = _merged(spark, root)
    if totals is not None:
        extracts = extracts.join(totals.select("extract_id"), "extract_id", "left_anti")
    steps = extracts.select("extract_id", F.row_number().over(Window.orderBy("received_at", "extract_id")).cast("long").alias("step"))
    if steps.isEmpty():
        return totals
    folder = f"{root}/merges/{uuid4().hex}"
    steps.write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    known, groups = (stored_studies(spark, folders), stored_groups(spark, folders)) if folders else (None, None)
    last = dict.fromkeys(TOTALS, 0) if totals is None else totals.orderBy(F.desc("version"), F.desc("step")).first().asDict()

    _changes(raw, steps, known).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    in_out = [changes.select("step", F.explode(_counted_in(f)).alias("group"), F.lit(n).alias("n"), F.when(F.col(f"{f}.completed"), n).otherwise(0).alias("done")) for f, n in (("facts", 1), ("old", -1))]
    nets = in_out[0].unionByName(in_out[1].where("group.kind is not null")).groupBy("step", "group.kind", "group.name", "group.detail")
    nets = nets.agg(F.sum("n").alias("studies"), F.sum("done").alias("completed")).where("studies <> 0 or completed <> 0")
    nets.write.parquet(f"{folder}/by_step")
    nets = spark.read.parquet(f"{folder}/by_step")
    _totals(steps, changes, nets, groups, last).withColumn("version", F.lit(version + 1)).write.parquet(f"{folder}/totals")

    whole = bool(folders) and (version + 1) % MERGES_TO_REWRITE == 0
    winners = keep_first(changes.select("study_key", "record_id", "facts"), "study_key", "record_id")
    new_groups = nets.groupBy("kind", "name", "detail").agg(F.sum("studies").alias("studies"), F.sum("completed").alias("completed"))
    if whole:
        winners = keep_first(known.unionByName(winners), "study_key", "record_id")
        both = groups.unionByName(new_groups).groupBy("kind", "name", "detail")
        new_groups = both.agg(F.sum("studies").alias("studies"), F.sum("completed").alias("completed"))
    winners.write.parquet(f"{folder}/winners")
    new_groups.write.parquet(f"{folder}/groups")
    row = literal_rows(spark, [(version + 1, folder, whole)], [("version", "int"), ("folder", "string"), ("whole", "boolean")])
    row.coalesce(1).write.mode("append").parquet(f"{root}/{MERGE_LOG}")
    return _merged(spark, root)[2]


def current_summary(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Studies and completed studies by ``type and phase``, ``condition`` or ``organization`` after the last merge."""
    folders, _, _ = _merged(spark, root)
    if not folders:
        return literal_rows(spark, [], [("name", "string"), ("detail", "string"), ("studies", "bigint"), ("completed", "bigint")])
    return stored_groups(spark, folders).where(F.col("kind") == kind).drop("kind")


def maintained_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new extracts into the maintained summaries; return the totals after each extract."""
    root = f"{output_root(spark)}/summaries/{hashlib.md5(tables_dir.encode()).hexdigest()[:12]}"
    totals = merge_extracts(spark, read_table(spark, tables_dir, "trial_records"), read_table(spark, tables_dir, "extracts"), root)
    if totals is None:
        return literal_rows(spark, [], [("extract_id", "bigint"), *[(c, "bigint") for c in TOTALS]])
    return totals.select("extract_id", *TOTALS)
