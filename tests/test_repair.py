"""Repaired tables and the links they lose, on small made-up rows."""

import tempfile

from trialkit.plans import repair
from trialkit.sources.snapshots import read_snapshot

STUDY = "study_key string, brief_title string, org_name string, overall_status string, phase string, start_date date"


def test_links_follow_merged_conditions_and_broken_ones_are_kept_apart(spark):
    studies = spark.createDataFrame([("a", "", "O", "FOO", "x" * 51, None), ("b", None, "O", "COMPLETED", None, None)], STUDY)
    loaded = spark.createDataFrame([("a", "Title", "Other", "BAR", None, None)], STUDY)
    conditions = spark.createDataFrame([(1, "asthma"), (7, "Asthma "), (2, "cough")], "condition_id long, condition_name string")
    links = spark.createDataFrame([("a", 1), ("a", 7), ("a", 2), ("a", 2), ("gone", 7), ("b", None), ("b", 9), ("b", 9)], "study_key string, condition_id long")
    root = tempfile.mkdtemp(prefix="trialkit-repair-")
    result = {r.study_key: tuple(r)[1:] for r in repair.publish_repaired(studies, conditions, links, loaded, root).collect()}
    assert result == {
        "a": ("Title", "O", "FOO", None, ["brief_title", "phase"], ["overall_status"], ["asthma", "cough"]),
        "b": (None, "O", "COMPLETED", None, [], ["brief_title"], []),
    }
    dropped = {tuple(r) for r in read_snapshot(spark, root, "dropped_links").collect()}
    assert dropped == {
        ("a", 1, "repeated", 1),
        ("a", 2, "repeated", 1),
        ("gone", 1, "missing_study", 1),
        ("b", None, "missing_condition", 1),
        ("b", 9, "missing_condition", 2),
    }
