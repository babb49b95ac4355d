"""Comparing a Spark result with a DuckDB statement over the same Parquet tables, made-up exports and job counts."""

from __future__ import annotations

import datetime
import math
import os
from uuid import uuid4

import duckdb
from pyspark.sql import functions as F

from trialkit.sources.tables import RAW_TEXT_COLUMNS

TABLES = ("trial_records", "extracts", "csv_files", "legacy_studies", "legacy_conditions", "legacy_links", "study_versions")


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, tables_dir: str):
    names, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == names, (df.columns, names)
    exp_n, got_n = normalise(expected), normalise(got)
    if exp_n != got_n:
        missing = [r for r in exp_n if r not in set(got_n)][:5]
        extra = [r for r in got_n if r not in set(exp_n)][:5]
        raise AssertionError(f"{len(got_n)} rows vs {len(exp_n)} expected; missing {missing}; extra {extra}")


def made_up_records(spark, rows):
    """Raw records made up for the test from (record_id, extract_id, title)."""
    records = spark.createDataFrame(rows, "record_id long, extract_id long, brief_title string")
    return records.select("*", *[F.lit(None).cast("string").alias(c) for c in RAW_TEXT_COLUMNS if c != "brief_title"])


def made_up_exports(spark, n):
    """Raw records and extracts made up for the test: 60 records of 7 studies in ``n`` extracts."""
    raw = made_up_records(spark, [(i, i % n, f"t{i % 7}") for i in range(60)])
    return raw, spark.range(n).selectExpr("id as extract_id", "timestamp_seconds(id) as received_at", "'x' as source_system")


def jobs_run(spark, action):
    """Number of Spark jobs that ``action`` starts."""
    group = uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
