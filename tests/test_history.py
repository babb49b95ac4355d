"""The condition hierarchy and the log of changed studies against plain versions of both."""

import pytest
from helpers import assert_same_rows, jobs_run, made_up_exports, tables_dir
from pyspark.sql import functions as F
from test_plans import plan_text

from trialkit.plans import change_log, hierarchy, incremental, loading
from trialkit.sources.tables import read_raw_records, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hierarchy_equals_a_comparison_of_all_names(spark, scale):
    assert_same_rows(hierarchy.condition_hierarchy_job(spark, tables_dir(scale)), hierarchy.CONDITION_HIERARCHY_SQL, tables_dir(scale))


def test_hierarchy_of_small_names(spark):
    rows = [(1, "asthma"), (1, "severe asthma"), (2, "asthma, severe, adult"), (3, "asthma - severe"), (3, "--"), (4, "adult")]
    got = {r[0]: tuple(r)[1:] for r in hierarchy.condition_hierarchy(spark.createDataFrame(rows, "study_key int, condition_name string")).collect()}
    assert got == {
        "asthma": ([], 1, 3),
        "severe asthma": (["asthma"], 1, 2),
        "asthma - severe": (["asthma"], 1, 2),
        "asthma, severe, adult": (["adult", "asthma - severe", "severe asthma"], 1, 1),
        "adult": ([], 1, 2),
        "--": ([], 1, 1),
    }


def test_change_log_equals_comparing_whole_snapshots(spark, tmp_path):
    folder, root = tables_dir("sf0.001"), str(tmp_path)
    raw, extracts = read_table(spark, folder, "trial_records"), read_table(spark, folder, "extracts")
    schedule = extracts.orderBy("received_at", "extract_id").collect()
    records = read_raw_records(spark, folder).cache()
    expected, before = set(), {}
    for n, extract in enumerate(schedule, start=1):
        kept = loading.kept_studies(records.where(F.col("extract_id").isin([e["extract_id"] for e in schedule[:n]])))
        listed = loading.study_condition_pairs(kept).groupBy("study_key").agg(F.collect_set("condition_name").alias("names"))
        after = {r["study_key"]: r for r in kept.select(*loading.STUDY_COLUMNS).join(listed, "study_key", "left").collect()}
        about = extract["received_at"], extract["source_system"]
        for key, study in after.items():
            if key not in before:
                expected.add((extract["extract_id"], key, "study_key", None, key, *about))
                continue
            for column in (*loading.STUDY_COLUMNS, "names"):
                old, new = ("|".join(sorted(s[column])) if column == "names" and s[column] else s[column] for s in (before[key], study))
                if old != new:
                    values = (v if v is None else str(v) for v in (old, new))
                    expected.add((extract["extract_id"], key, "conditions" if column == "names" else column, *values, *about))
        before = after
    half = extracts.where(F.col("extract_id").isin([e["extract_id"] for e in schedule[: len(schedule) // 2]]))
    for known in (half, extracts, extracts):
        incremental.apply_extracts(spark, raw, known, root)
        log = [tuple(r) for r in change_log.log_changes(spark, known, root).collect()]
    assert len(log) == len(set(log)) and set(log) == expected


def test_changes_of_conditions_and_status(spark):
    """Raw records made up for the test."""
    rows = [
        (1, "a", 9, 10, "Asthma, Flu", "COMPLETED"),
        (2, "a", 7, 20, "Flu, Asthma", "COMPLETED"),
        (3, "a", 5, 30, None, "WITHDRAWN"),
        (3, "b", 6, 30, "Flu", None),
    ]
    records = spark.createDataFrame(rows, "version int, study_key string, record_id long, extract_id long, conditions string, overall_status string")
    names = loading.study_condition_pairs(records.where("record_id = 9")).collect()
    got = {tuple(r)[1:] for r in change_log.study_changes(records).collect()}
    assert got == {
        (10, "a", "study_key", None, "a"),
        (30, "a", "conditions", "|".join(sorted(r["condition_name"] for r in names)), None),
        (30, "a", "overall_status", "COMPLETED", "WITHDRAWN"),
        (30, "b", "study_key", None, "b"),
    }


def test_keys_of_touched_studies_stay_off_the_driver(spark, tmp_path):
    for name, rows in (("merged", [("a", 1), ("a", 2), ("b", 3), ("c", 4)]), ("new", [("a", 2), ("a", 2), ("c", 4)])):
        spark.createDataFrame(rows, "study_key string, record_id long").write.parquet(f"{tmp_path}/{name}")
    records = change_log.records_of_touched_studies(*[spark.read.parquet(f"{tmp_path}/{name}") for name in ("merged", "new")])
    assert "Broadcast" not in plan_text(records)
    assert sorted(tuple(r) for r in records.collect()) == [("a", 1), ("a", 2), ("c", 4)]


def test_logging_more_extracts_takes_no_more_jobs(spark, tmp_path):
    def log(n):
        raw, extracts = made_up_exports(spark, n)
        incremental.apply_extracts(spark, raw, extracts, f"{tmp_path}/{n}")
        entries = change_log.log_changes(spark, extracts, f"{tmp_path}/{n}")
        assert entries.where("column_name = 'study_key'").count() == 7

    assert 0 < jobs_run(spark, lambda: log(30)) <= jobs_run(spark, lambda: log(3)) + 5
