"""Snapshot publishing, rule enforcement, audit isolation, CSV export and incremental merge."""

import os
import random
import tempfile

import pytest

from helpers import assert_same_rows, jobs_run, made_up_exports, made_up_records, tables_dir
from trialkit.plans import incremental, loading, publishing
from trialkit.sources.snapshots import latest_snapshot_id, read_snapshot
from trialkit.sources.export import export_csv
from trialkit.sources.tables import read_raw_records, read_table


def test_publish_then_rejected_load_keeps_previous_snapshot(spark):
    root = tempfile.mkdtemp(prefix="trialkit-registry-")
    raw = read_raw_records(spark, tables_dir("sf0.001"))
    sid, counts = publishing.load_and_publish(spark, raw, root)
    assert latest_snapshot_id(spark, root) == sid
    assert counts["studies"] == read_snapshot(spark, root, "studies").count()
    with pytest.raises(publishing.LoadRejected):
        publishing.load_and_publish(spark, raw, root, enforce_rules=True)
    assert latest_snapshot_id(spark, root) == sid


def test_rerun_gives_same_content_and_ids(spark):
    root = tempfile.mkdtemp(prefix="trialkit-registry-")
    raw = read_raw_records(spark, tables_dir("sf0.001"))
    first, _ = publishing.load_and_publish(spark, raw, root)
    second, _ = publishing.load_and_publish(spark, raw, root)
    assert second > first and latest_snapshot_id(spark, root) == second
    for table in ("studies", "conditions", "study_conditions"):
        a = read_snapshot(spark, root, table, first).drop("created_at")
        b = read_snapshot(spark, root, table, second).drop("created_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    links = read_snapshot(spark, root, "study_conditions")
    studies = read_snapshot(spark, root, "studies")
    assert links.join(studies, "study_key", "left_anti").count() == 0


def test_strict_load_drops_invalid_statuses_without_orphans(spark):
    root = tempfile.mkdtemp(prefix="trialkit-registry-")
    raw = read_raw_records(spark, tables_dir("odd"))
    sid, _ = publishing.load_and_publish(spark, raw, root, strict_status=True)
    studies = read_snapshot(spark, root, "studies", sid)
    links = read_snapshot(spark, root, "study_conditions", sid)
    assert links.join(studies, "study_key", "left_anti").count() == 0
    report = {r["metric"]: r["value"] for r in read_snapshot(spark, root, "load_report", sid).collect()}
    assert report["studies_dropped"] > 0
    assert_same_rows(studies.select(*loading.STUDY_COLUMNS), loading.REGISTRY_STUDIES_VALID_STATUS_SQL, tables_dir("odd"))


@pytest.mark.parametrize("most_folders", [10, 1])
def test_incremental_merge_equals_full_load_and_is_idempotent(spark, monkeypatch, most_folders):
    monkeypatch.setattr(incremental, "MOST_FOLDERS", most_folders)
    root = tempfile.mkdtemp(prefix="trialkit-merge-")
    d = tables_dir("sf0.001")
    raw, extracts = read_table(spark, d, "trial_records"), read_table(spark, d, "extracts")
    first = extracts.orderBy("received_at", "extract_id").limit(1)
    # The first run sees the first export's rows only; the others arrive later.
    v1 = incremental.apply_extracts(spark, raw.join(first, "extract_id", "left_semi").select(*raw.columns), first, root)
    assert v1 == 1
    version = incremental.apply_extracts(spark, raw, extracts, root)
    assert version == extracts.count()
    assert incremental.apply_extracts(spark, raw, extracts, root) == version
    assert_same_rows(incremental.merged_studies(spark, root, version), loading.REGISTRY_STUDIES_SQL, d)
    assert os.path.isdir(f"{incremental.state_folder(spark, root, version)}/study_conditions")


def test_incremental_merge_goes_on_after_a_stop_while_writing_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="trialkit-merge-")
    d = tables_dir("sf0.001")
    raw, extracts = read_table(spark, d, "trial_records"), read_table(spark, d, "extracts").limit(2)

    def stop(pairs, dimension):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "study_condition_bridge", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.apply_extracts(spark, raw, extracts, root)
    os.makedirs(f"{root}/{incremental.STATE_LOG}/_temporary")  # as a first write that was stopped leaves it
    version = incremental.apply_extracts(spark, raw, extracts, root)
    assert version == 2 and incremental.merged_studies(spark, root, version).count() > 0


def test_each_extract_adds_the_records_that_win_at_its_turn(spark, tmp_path):
    rng = random.Random(5)
    rows = [(n, rng.randrange(12), rng.choice("abcdefgh")) for n in range(150)]
    raw = made_up_records(spark, rows + rows[:20])
    turns = rng.sample(range(12), 12)
    extracts = spark.createDataFrame([(e, turns.index(e) // 2) for e in range(12)], "extract_id long, received_at long")
    expected, kept = set(), {}
    for e in sorted(range(12), key=lambda e: (turns.index(e) // 2, e)):
        for title in "abcdefgh":
            first = min((r for r, x, t in rows if (x, t) == (e, title)), default=None)
            if first is not None and first < kept.get(title, 999):
                kept[title] = first
                expected.add((e, title, first))
    for known in (extracts.where("received_at < 2"), extracts, extracts):
        version = incremental.apply_extracts(spark, raw, known, str(tmp_path))
    assert version == 12
    won = spark.read.parquet(f"{tmp_path}/winners/*").select("extract_id", "brief_title", "record_id").collect()
    assert len(won) == len(expected) and set(map(tuple, won)) == expected


def test_merging_more_extracts_takes_no_more_jobs(spark, tmp_path):
    def merge(n):
        return lambda: incremental.apply_extracts(spark, *made_up_exports(spark, n), f"{tmp_path}/{n}")

    assert 0 < jobs_run(spark, merge(30)) <= jobs_run(spark, merge(3)) + 5


def test_export_keeps_outer_spaces(spark):
    out = tempfile.mkdtemp(prefix="trialkit-export-")
    export_csv(spark.createDataFrame([(" a ", "b\t")], "x string, y string"), f"{out}/t")
    back = spark.read.option("header", "true").csv(f"{out}/t").first()
    assert tuple(back) == (" a ", "b\t")


def test_new_conditions_are_numbered_on(spark):
    table = tempfile.mkdtemp(prefix="trialkit-append-") + "/t"
    stored = spark.createDataFrame([(7, "flu", False)], "condition_id long, condition_name string, appended boolean")
    stored.write.parquet(table)
    names = spark.createDataFrame([("cold",), ("asthma",), ("flu",), ("cold",)], "condition_name string")
    expected = [(7, "flu", False), (8, "asthma", True), (9, "cold", True)]
    assert sorted(map(tuple, publishing.append_new_conditions(names, table).collect())) == expected
    assert sorted(map(tuple, publishing.append_new_conditions(names, table).collect())) == expected
