"""Maintained summaries against a full recount after every extract.  The records are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from trialkit.plans import summaries
from trialkit.plans.loading import kept_studies, study_condition_pairs
from trialkit.sources.tables import RAW_TEXT_COLUMNS, null_raw_tokens

RAW = "record_id long, extract_id long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)


def record(i, extract, rng):
    given = {
        "brief_title": f"study {rng.randrange(12)}",
        "organization_full_name": rng.choice(["a", "NA", None]),
        "overall_status": rng.choice(["COMPLETED", "RECRUITING", None]),
        "study_type": rng.choice(["x", None]),
        "conditions": rng.choice([None, "asthma", "asthma|gout", "gout, measles"]),
    }
    return (i, extract, *[given.get(c) for c in RAW_TEXT_COLUMNS])


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [record(i, rng.randrange(1, 8), rng) for i in range(60)]
    raw = spark.createDataFrame(rows + rows[:9] + [record(99, 50, rng)], RAW).cache()
    order = [3, 5, 1, 8, 2, 6, 4, 7]  # extract 8 has no records, extract 50 isn't listed
    extracts = spark.createDataFrame([(e, f"2024-01-{1 + i // 2:02}") for i, e in enumerate(order)], "extract_id long, received_at string")
    return raw, extracts.withColumn("received_at", F.to_timestamp("received_at")), sorted(order, key=lambda e: (order.index(e) // 2, e))


def recount(raw, merged):
    kept = kept_studies(null_raw_tokens(raw.where(F.col("extract_id").isin(merged))))
    pairs = study_condition_pairs(kept)
    n, completed, orgs = kept.agg(F.count("*"), F.count_if(F.col("overall_status") == "COMPLETED"), F.count_distinct("org_name")).first()
    linked, names = pairs.agg(F.count_distinct("study_key"), F.count_distinct("condition_name")).first()
    return n, completed, orgs, names, n - linked


def totals(frame):
    return {r.extract_id: tuple(r[c] for c in summaries.TOTALS) for r in frame.collect()}


def test_totals_equal_a_recount_after_every_extract(spark, tables, tmp_path):
    raw, extracts, order = tables
    expected = {e: recount(raw, order[: i + 1]) for i, e in enumerate(order)}
    assert totals(summaries.merge_extracts(spark, raw, extracts, f"{tmp_path}/once")) == expected
    for n in (2, 2, 5, 8):
        got = totals(summaries.merge_extracts(spark, raw, extracts.where(F.col("extract_id").isin(order[:n])), f"{tmp_path}/steps"))
        assert got == {e: expected[e] for e in order[:n]}
    studies = kept_studies(null_raw_tokens(raw.where("extract_id < 50")))
    by_type = studies.groupBy("study_type", "phase").agg(F.count("*"), F.count_if(F.coalesce(F.col("overall_status") == "COMPLETED", F.lit(False))))
    for root in ("once", "steps"):
        got = summaries.current_summary(spark, f"{tmp_path}/{root}", "type and phase")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, by_type.collect())))


def test_a_merge_that_stopped_is_made_again(spark, tables, tmp_path, monkeypatch):
    raw, extracts, order = tables
    root = str(tmp_path)
    summaries.merge_extracts(spark, raw, extracts.where(F.col("extract_id").isin(order[:3])), root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(summaries, "literal_rows", stop)  # everything is written but the log
        with pytest.raises(KeyboardInterrupt):
            summaries.merge_extracts(spark, raw, extracts, root)
    assert len(totals(summaries._merged(spark, root)[2])) == 3
    monkeypatch.setattr(summaries, "MERGES_TO_REWRITE", 2)
    got = totals(summaries.merge_extracts(spark, raw, extracts, root))
    assert got[order[-1]] == recount(raw, order) and len(got) == len(order)
    assert len(summaries._merged(spark, root)[0]) == 1
    assert {r["name"] for r in summaries.current_summary(spark, root, "condition").collect()} <= {"asthma", "gout", "measles"}
