"""Streaming jobs over several micro-batches equal the batch jobs.

The raw rows are split into files whose order puts late records (smaller
record ids, retransmitted copies) after later ones, and the stream reads one
file per micro-batch, so winners change and counts are retracted.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, tables_dir
from trialkit.plans import loading, records
from trialkit.sources.tables import read_table
from trialkit.streaming import ingest as S


@pytest.fixture(scope="module")
def split_input(spark):
    folder = tempfile.mkdtemp(prefix="trialkit-stream-in-")
    raw = read_table(spark, tables_dir("odd"), "trial_records")
    # Part k holds the rows whose record id falls in slice k counted from the end,
    # so the earliest records arrive last.
    parts = 4
    n = raw.agg(F.max("record_id")).first()[0] + 1
    for k in range(parts):
        lo, hi = n - (k + 1) * n // parts, n - k * n // parts
        raw.where((F.col("record_id") >= lo) & (F.col("record_id") < hi)).coalesce(1).write.parquet(
            f"{folder}/trial_records/part{k}"
        )
    return raw, folder


def stream_of(spark, folder):
    schema = read_table(spark, tables_dir("odd"), "trial_records").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/trial_records/*")


def test_registry_ingest_equals_batch_load(spark, split_input):
    _, folder = split_input
    root = tempfile.mkdtemp(prefix="trialkit-stream-")
    S.ingest_registry(spark, stream_of(spark, folder), root)
    tables = S.ingested_tables(spark, root)
    assert spark.read.parquet(f"{root}/winners").select("batch_id").distinct().count() == 4
    assert_same_rows(tables["studies"], loading.REGISTRY_STUDIES_SQL, tables_dir("odd"))
    assert_same_rows(tables["study_conditions"], loading.STUDY_CONDITION_LINKS_SQL, tables_dir("odd"))
    # A restart over the same checkpoint finds nothing new and changes nothing.
    S.ingest_registry(spark, stream_of(spark, folder), root)
    assert_same_rows(S.ingested_tables(spark, root)["studies"], loading.REGISTRY_STUDIES_SQL, tables_dir("odd"))


def test_unexpected_status_counts_retract(spark, split_input, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    _, folder = split_input
    root = tempfile.mkdtemp(prefix="trialkit-stream-")
    S.count_unexpected_statuses(spark, stream_of(spark, folder), root)
    winners = spark.read.parquet(f"{root}/winners")
    assert set(winners.columns) == {"study_key", "record_id", "overall_status", "batch_id"}
    replaced = winners.groupBy("study_key").count().where(F.col("count") > 1)
    assert replaced.count() > 0
    assert spark.read.parquet(f"{root}/_compactions").count() == 2
    assert_same_rows(S.unexpected_status_counts(spark, root), loading.UNEXPECTED_STATUS_COUNTS_SQL, tables_dir("odd"))


def test_extract_quality_equals_batch(spark, split_input, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 3)
    _, folder = split_input
    root = tempfile.mkdtemp(prefix="trialkit-stream-")
    S.track_extract_quality(spark, stream_of(spark, folder), root)
    extracts = read_table(spark, tables_dir("odd"), "extracts")
    assert_same_rows(S.extract_quality_counts(spark, extracts, root), records.EXTRACT_QUALITY_SQL, tables_dir("odd"))


def test_empty_stream_gives_empty_results(spark):
    folder = tempfile.mkdtemp(prefix="trialkit-stream-empty-")
    raw = read_table(spark, tables_dir("sf0.001"), "trial_records")
    raw.limit(0).write.parquet(f"{folder}/trial_records/part0")
    stream = spark.readStream.schema(raw.schema).parquet(f"{folder}/trial_records/*")
    root = tempfile.mkdtemp(prefix="trialkit-stream-")
    S.ingest_registry(spark, stream, root)
    assert S.ingested_studies(spark, root).count() == 0
    assert S.unexpected_status_counts(spark, root).count() == 0
    extracts = read_table(spark, tables_dir("sf0.001"), "extracts")
    counts = S.extract_quality_counts(spark, extracts, root)
    assert counts.count() == extracts.count() and counts.where("rows <> 0").count() == 0


def test_only_changed_studies_are_recorded_and_stopped_compactions_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 1)
    root = str(tmp_path)
    batch = lambda *rows: spark.createDataFrame(rows, "study_key string, record_id long, overall_status string")
    record = lambda rows, n: [tuple(r) for r in S._record_winners(spark, root, batch(*rows), n)[0].collect()]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(S, "literal_rows", stop)  # the compaction is written but not logged
        with pytest.raises(KeyboardInterrupt):
            record([("a", 5, "x"), ("b", 6, "x")], 0)
    (tmp_path / "_compactions/_temporary").mkdir(parents=True)
    assert sorted(record([("a", 5, "x"), ("b", 6, "x")], 0)) == [("a", 5, "x"), ("b", 6, "x")]
    assert record([("a", 5, "x"), ("b", 2, "y")], 1) == [("b", 2, "y")]
    assert sorted(map(tuple, S.current_winners(spark, root).collect())) == [("a", 5, "x"), ("b", 2, "y")]
