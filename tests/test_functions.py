"""Unit cases for the column expressions, on small rows built here."""

import datetime


from trialkit.functions import (
    lenient_date,
    map_status,
    normalize_header,
    null_tokens_to_null,
    pct,
    round_ratio,
    split_conditions,
    strict_date,
    study_key,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_study_key_known_values(spark):
    df = spark.createDataFrame(
        [("Test Study", "Test Study Full", "ACME Pharma", "2020-01-01")],
        "brief_title string, full_title string, organization_full_name string, start_date string",
    )
    row = df.select(study_key().alias("k"), study_key(organization=None).alias("o")).first()
    assert row["k"] == "c64274b775fc714c"
    assert row["o"] == "40a67f141060ec19"


def test_study_key_changes_with_date_and_writes_nan_for_nulls(spark):
    df = spark.createDataFrame(
        [("T", "F", "O", "2020-01-01"), ("T", "F", "O", "2021-01-01"), ("T", None, "O", "2020-01-01"), ("T", "nan", "O", "2020-01-01")],
        "brief_title string, full_title string, organization_full_name string, start_date string",
    )
    keys = [r["k"] for r in df.select(study_key().alias("k")).collect()]
    assert len(keys[0]) == 16 and keys[0] != keys[1]
    assert keys[2] == keys[3]


def test_split_conditions_basic_cases(spark):
    rows = [("s1", "Diabetes, asthma|Cold,  x "), ("s2", None), ("s3", "A, bb, ccc"), ("s4", "   \t ")]
    df = spark.createDataFrame(rows, "k string, c string").select("k", split_conditions("c").alias("n"))
    got = {r["k"]: sorted(r["n"]) for r in df.collect()}
    assert got == {"s1": ["asthma", "cold", "diabetes"], "s2": [], "s3": ["ccc"], "s4": []}


def test_split_conditions_odd_text(spark):
    text = "Diabetes Mellitus, Type 2|\tHealthy | healthy ;a; b|HEALTHY"
    got = one(spark, text, split_conditions("v"))
    assert sorted(got) == ["diabetes mellitus", "healthy", "healthy ;a; b", "type 2"]


def test_map_status_exact_matches_only(spark):
    rows = [("ENROLLING_BY_INVITATION",), ("WITHHELD",), ("TEMPORARILY_NOT_AVAILABLE",), ("COMPLETED",), ("FOO",), (" RECRUITING",), ("AVAILABLE",), (None,)]
    got = [r["r"] for r in spark.createDataFrame(rows, "v string").select(map_status("v").alias("r")).collect()]
    assert got == ["RECRUITING", "UNKNOWN", "SUSPENDED", "COMPLETED", "FOO", " RECRUITING", "AVAILABLE", None]


def test_lenient_and_strict_dates(spark):
    cases = {
        "2021-01-01": (datetime.date(2021, 1, 1), datetime.date(2021, 1, 1)),
        "2004-10": (datetime.date(2004, 10, 1), None),
        "2004": (datetime.date(2004, 1, 1), None),
        " 2021-01-01\t": (datetime.date(2021, 1, 1), None),
        "notadate": (None, None),
        "2021-02-30": (None, None),
        "2021-13": (None, None),
        "31/12/2019": (None, None),
        "2021-01-01 10:00": (None, None),
        "2030-05-05": (datetime.date(2030, 5, 5), datetime.date(2030, 5, 5)),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: (r["l"], r["s"]) for r in df.select("v", lenient_date("v").alias("l"), strict_date("v").alias("s")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] == (None, None)


def test_null_tokens(spark):
    rows = [(v,) for v in ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", " NA", "na", "x"]]
    got = [r["r"] for r in spark.createDataFrame(rows, "v string").select(null_tokens_to_null("v").alias("r")).collect()]
    assert got == [None] * 11 + [" NA", "na", "x"]


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (1, 8), (5, 0), (0, 7)], "n long, d long")
    got = [r["p"] for r in df.select(pct("n", "d").alias("p")).collect()]
    assert got == [1.01, 33.33, 66.67, 12.5, None, 0.0]


def test_round_ratio_negative(spark):
    df = spark.createDataFrame([(-1, 4), (-5, 2), (1, 4), (7, 3)], "n long, d long")
    got = [r["p"] for r in df.select(round_ratio("n", "d", 1).alias("p")).collect()]
    assert got == [-0.3, -2.5, 0.3, 2.3]


def test_normalize_header(spark):
    rows = [(" Organization-Full-Name ",), ("OVERALL STATUS ",), ("Brief  Title",), ("\ufeffPhases",), ("Unnamed: 0",)]
    got = [r["r"] for r in spark.createDataFrame(rows, "v string").select(normalize_header("v").alias("r")).collect()]
    assert got == ["organization_full_name", "overall_status", "brief__title", "_phases", "unnamed__0"]
