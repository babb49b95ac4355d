"""Posted versions, master studies and standard terms on small rows with hand-written results."""

import tempfile
from datetime import date, datetime

from trialkit.plans import merging, versions
from trialkit.sources.snapshots import read_snapshot

VERSION = "version_id long, record_id long, posted_at timestamp, overall_status string, start_date string, completion_date string"


def day(n):
    return datetime(2024, 1, n)


def test_history_starts_a_row_per_change_only(spark):
    rows = [
        (1, 7, day(1), "RECRUITING", "2020", None),
        (2, 7, day(2), "RECRUITING", "2020-01-01", "NA"),
        (3, 7, day(3), "WITHHELD", "2020", None),
        (4, 7, day(3), "COMPLETED", "2020", "2021-05"),
        (5, 7, day(4), "RECRUITING", "2020", None),
    ]
    history = versions.version_history(spark.createDataFrame(rows, VERSION)).orderBy("version_no").collect()
    assert [(r.version_no, r.valid_from, r.valid_to, r.is_current, r.overall_status) for r in history] == [
        (1, day(1), day(3), False, "RECRUITING"),
        (2, day(3), day(4), False, "COMPLETED"),
        (3, day(4), None, True, "RECRUITING"),
    ]


def test_date_audit_gives_partial_dates_the_benefit_of_the_doubt(spark):
    kept = spark.createDataFrame([(i, f"k{i}") for i in range(1, 7)], "record_id long, study_key string")
    rows = [
        (1, 1, day(1), "COMPLETED", "2020-03-10", "2020-03"),
        (2, 2, day(1), "COMPLETED", "2020-03-10", "2020-02"),
        (3, 3, day(1), "COMPLETED", "2020-03-10", None),
        (4, 4, day(1), "RECRUITING", "2020-03-10", "2030"),
        (5, 5, day(1), "COMPLETED", "2031", "2030"),
    ]
    audit = versions.completion_date_audit(kept, spark.createDataFrame(rows, VERSION)).collect()
    assert {r.study_key: r.issues for r in audit} == {
        "k2": ["end_before_start"],
        "k3": ["completed_without_end"],
        "k5": ["end_before_start", "future_date"],
    }


def loaded(spark, rows):
    """Made-up studies: key, title, organisation, status, start date, phase, conditions."""
    columns = "study_key string, brief_title string, org_name string, overall_status string, start_date date, phase string, conditions string"
    others = ("full_title", "org_class", "responsible_party", "study_type", "standard_age", "primary_purpose")
    return spark.createDataFrame(rows, columns).selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in others])


def test_the_fullest_study_becomes_the_master(spark):
    kept = loaded(spark, [
        ("a", "T", "O", "COMPLETED", None, None, "Asthma"),
        ("b", "T", "O", "COMPLETED", date(2020, 1, 1), "PHASE1", "asthma, Cough"),
        ("c", "T", "O", "WITHDRAWN", date(2019, 1, 1), "PHASE1", None),
        ("d", "T", None, None, None, None, "Cough"),
        ("e", "T", None, None, None, None, None),
    ])
    root = tempfile.mkdtemp(prefix="trialkit-masters-")
    masters = {r.study_key: (r.merged_keys, r.conditions) for r in merging.publish_masters(kept, root).collect()}
    assert masters == {"c": (["a", "b"], ["asthma", "cough"]), "d": ([], ["cough"]), "e": ([], [])}
    links = read_snapshot(spark, root, "study_conditions").join(read_snapshot(spark, root, "conditions"), "condition_id")
    assert sorted((r.study_key, r.condition_name) for r in links.collect()) == [("c", "asthma"), ("c", "cough"), ("d", "cough")]


def test_the_most_used_variant_becomes_the_term(spark):
    kept = loaded(spark, [
        ("a", "T", "O", "COMPLETED", None, None, "hypertension"),
        ("b", "T", "O", None, None, None, "hypertension, hypertensions"),
        ("c", "T", "O", "COMPLETED", None, None, "Hyper-tension, Cough"),
    ])
    root = tempfile.mkdtemp(prefix="trialkit-terms-")
    terms = {r.term: (r.variants, r.number_of_studies, r.completed) for r in merging.publish_terms(kept, root).collect()}
    assert terms == {"hypertension": (["hyper-tension", "hypertensions"], 3, 2), "cough": ([], 1, 1)}
    assert read_snapshot(spark, root, "study_terms").count() == 4
