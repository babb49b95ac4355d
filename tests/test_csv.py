"""Parsing uploaded CSV text.  All file contents here are made up for the test."""

import tempfile

from pyspark.sql import functions as F

from trialkit.plans.publishing import csv_registry_load_job
from trialkit.sources.tables import OUTPUT_DIR_CONF
from trialkit.plans.csv_ingest import delivered_records, ingest_deliveries
from trialkit.sources.csv_text import csv_cells, csv_records, infer_cell_types

HEADER = "Brief Title,Organization Full Name,OVERALL STATUS ,Phase,Conditions,Enrollment"
FILES = [
    (
        1,
        "\ufeff" + HEADER + "\r\n"
        'Study A,"Org, Inc.",COMPLETED,PHASE1,"Asthma, Cold",12\r\n'
        '"Multi\r\nline",Org B,NA,,"He said ""hi""",N/A\r\n'
        "\r\n"
        "too,few\r\n"
        "Study C,Org C,RECRUITING,PHASE2,Healthy,7\r\n",
    ),
    (
        2,
        "Conditions,Brief Title\n"
        'x,"never closed\n'
        "y,z\n",
    ),
    (3, "a,b\n1,2\n3,4,5\n\n"),
]


def files_df(spark):
    return spark.createDataFrame(FILES, "file_id long, content string")


def test_records_and_cells(spark):
    cells = csv_cells(csv_records(files_df(spark)))
    got = {(r["file_id"], r["record_no"], r["column_no"]): (r["header"], r["value"]) for r in cells.collect()}
    assert got[(1, 1, 2)] == ("Organization Full Name", "Org, Inc.")
    assert got[(1, 2, 1)] == ("Brief Title", "Multi\r\nline")
    assert got[(1, 2, 3)] == ("OVERALL STATUS ", None)
    assert got[(1, 2, 4)] == ("Phase", None)
    assert got[(1, 2, 5)] == ("Conditions", 'He said "hi"')
    assert got[(1, 4, 5)] == ("Conditions", "Healthy")
    assert not any(k[:2] == (1, 3) for k in got)
    # An unterminated quote runs to the end of the file.
    assert got[(2, 1, 2)] == ("Brief Title", "never closed\ny,z\n")
    assert {k for k in got if k[0] == 3} == {(3, 1, 1), (3, 1, 2)}


def test_delivery_maps_headers_and_quarantines(spark):
    parsed, quarantined = delivered_records(csv_records(files_df(spark)))
    rows = {(r["file_id"], r["record_no"]): r for r in parsed.collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 4), (2, 1), (3, 1)}
    a = rows[(1, 1)]
    assert (a["brief_title"], a["organization_full_name"], a["overall_status"], a["phases"], a["enrollment"]) == (
        "Study A", "Org, Inc.", "COMPLETED", "PHASE1", "12"
    )
    assert rows[(1, 2)]["enrollment"] is None and rows[(1, 2)]["full_title"] is None
    bad = {(r["file_id"], r["record_no"]): r["raw_text"] for r in quarantined.collect()}
    assert bad[(1, 3)] == "too,few"
    assert set(bad) == {(1, 3), (3, 2)}


def test_inferred_types(spark):
    typed = infer_cell_types(csv_cells(csv_records(files_df(spark))))
    types = {(r["file_id"], r["header"]): r["inferred_type"] for r in typed.select("file_id", "header", "inferred_type").distinct().collect()}
    assert types[(1, "Enrollment")] == "bigint"
    assert types[(1, "Brief Title")] == "string"
    assert types[(3, "a")] == "bigint"
    assert typed.where(F.col("inferred_type") == "bigint").where(F.col("long_value").isNull() & F.col("value").isNotNull()).count() == 0


def cells_of(spark, content):
    files = spark.createDataFrame([(1, content)], "file_id long, content string")
    return [(r["record_no"], r["header"], r["value"]) for r in csv_cells(csv_records(files)).collect()]


def test_only_line_feeds_end_records(spark):
    assert cells_of(spark, "a,b\n1\r2,3\r\n") == [(1, "a", "1\r2"), (1, "b", "3")]


def test_text_after_a_closing_quote_is_kept(spark):
    assert cells_of(spark, 'a,b\n"x ""y"""z,"1,\n2"\n') == [(1, "a", 'x "y"z'), (1, "b", "1,\n2")]


def test_types_hold_every_value(spark):
    content = "day,none,long,flag\n2021-02-30,NA,12345678901234567890,true\n2021-02-01,,1,FALSE\n"
    files = spark.createDataFrame([(1, content)], "file_id long, content string")
    typed = infer_cell_types(csv_cells(csv_records(files))).select("header", "inferred_type").distinct()
    assert dict(map(tuple, typed.collect())) == {"day": "string", "none": "string", "long": "string", "flag": "boolean"}


def test_delivering_a_file_again_replaces_its_rows(spark):
    root = tempfile.mkdtemp(prefix="trialkit-deliveries-")
    first = spark.createDataFrame([(1, "Brief Title\nA\nB\n"), (2, "Brief Title\nC\n")], "file_id long, content string")
    assert ingest_deliveries(spark, first, root).count() == 3
    again = spark.createDataFrame([(1, "Brief Title\nbad,row\n")], "file_id long, content string")
    assert ingest_deliveries(spark, again, root).count() == 0
    assert [r["brief_title"] for r in ingest_deliveries(spark, first.where("file_id = 2"), root).collect()] == ["C"]


def test_first_matching_header_counts_and_large_file_ids_survive(spark, tmp_path):
    """The uploads are made up for the test."""
    large = 8589934597
    files = [
        (large, "a.csv", "Brief Title,Phase,Phases\nOne,PHASE1,PHASE2\nTwo,PHASE3,\n"),
        (5, "b.csv", "Brief Title,Phases,Phase\nOne,PHASE4,PHASE2\nThree,PHASE1,x,y\n"),
    ]
    rows = spark.createDataFrame(files, "file_id long, file_name string, content string")
    rows.withColumn("received_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/csv_files.parquet")
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_path}/out")
    try:
        loads = [csv_registry_load_job(spark, str(tmp_path)).collect() for _ in range(2)]
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF) if before is None else spark.conf.set(OUTPUT_DIR_CONF, before)
    for load in loads:
        assert sorted((r.brief_title, r.phase, r.file_id, r.record_no) for r in load) == [("One", "PHASE4", 5, 1), ("Two", "PHASE3", large, 2)]
