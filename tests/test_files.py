"""Reading registry CSV files with Spark's reader, and appending tables.

The CSV content is made up for the test.
"""

import os
import tempfile

from trialkit.sources.files import append_table, normalize_column_names, read_csv_inferred, read_registry_csv

CONTENT = (
    "\ufeffBrief Title,Organization-Full-Name,OVERALL STATUS ,Phase,Conditions,Extra\n"
    '"Study, one",Org A,COMPLETED,PHASE1,"Asthma|Cold",x\n'
    '"Two\nlines",NA,,N/A,Healthy,y\n'
)


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="trialkit-csv-")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_read_registry_csv_maps_headers_and_nulls(spark):
    rows = read_registry_csv(spark, write_csv(CONTENT)).orderBy("brief_title").collect()
    assert [r["brief_title"] for r in rows] == ["Study, one", "Two\nlines"]
    assert rows[0]["organization_full_name"] == "Org A" and rows[0]["phases"] == "PHASE1"
    assert rows[0]["overall_status"] == "COMPLETED" and rows[0]["conditions"] == "Asthma|Cold"
    assert rows[1]["organization_full_name"] is None and rows[1]["phases"] is None
    assert rows[1]["overall_status"] is None and rows[0]["full_title"] is None


def test_normalize_column_names_first_wins(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Brief Title` long, `brief title` long, `Phase` long")
    assert normalize_column_names(df).columns == ["brief_title", "phases"]


def test_inferred_csv_types(spark):
    df = read_csv_inferred(spark, write_csv("a,b,c\n1,2.5,x\n3,4,y\n"))
    assert dict(df.dtypes) == {"a": "int", "b": "double", "c": "string"}


def test_append_table_reads_back(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="trialkit-append-"), "t")
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    append_table(df, target)
    assert append_table(df, target).count() == 2
