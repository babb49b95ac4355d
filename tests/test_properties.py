"""Property tests: column expressions against plain-Python versions on generated text.

Each example is a list of values evaluated in one Spark job.
"""

import datetime
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trialkit.functions import lenient_date, pct, split_conditions, strict_date, study_key

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])

# Text built from the characters registry fields actually mix: letters, accents, digits,
# delimiters, tabs, no-break spaces and other white space.
ALPHABET = "aAbBzZéÉß1290 ,|;\t\n\r  -_/.'"
texts = st.text(alphabet=ALPHABET, max_size=40)


def py_strip(s: str) -> str:
    return s.strip()


def py_split(text):
    if text is None:
        return set()
    names = set()
    for token in re.split(r"[,|]", text):
        token = py_strip(token)
        if len(token) >= 3:
            names.add(token.lower())
    return names


def py_date(text, lenient):
    if text is None:
        return None
    t = py_strip(text) if lenient else text
    patterns = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")]
    if lenient:
        patterns += [(r"\d{4}-\d{2}", "%Y-%m"), (r"\d{4}", "%Y")]
    for pattern, fmt in patterns:
        if re.fullmatch(pattern, t, flags=re.ASCII):
            try:
                return datetime.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=60))
def test_split_conditions_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: set(r["n"]) for r in df.select("i", split_conditions("v").alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == py_split(v), v


dates = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1000, 1, 1)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m: f"{y:04d}-{m:02d}", st.integers(1000, 2999), st.integers(0, 13)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 2999), st.integers(1, 12), st.integers(28, 32)),
    st.builds(lambda a, d, b: a + d + b, st.sampled_from(["", " ", "\t", " "]), st.dates().map(str), st.sampled_from(["", " ", "x"])),
    texts,
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=60))
def test_dates_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", lenient_date("v").alias("l"), strict_date("v").alias("s")).collect()
    got = {r["i"]: (r["l"], r["s"]) for r in rows}
    for i, v in enumerate(values):
        assert got[i] == (py_date(v, True), py_date(v, False)), v


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=60))
def test_pct_matches_decimal(spark, pairs):
    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = {r["i"]: r["p"] for r in df.select("i", pct("n", "d").alias("p")).collect()}
    for i, (n, d) in enumerate(pairs):
        want = None if d == 0 else float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[i] == want, (n, d)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)), min_size=1, max_size=40))
def test_study_key_matches_hashlib(spark, pairs):
    df = spark.createDataFrame(
        [(i, t, f, "Org", "2020-01-01") for i, (t, f) in enumerate(pairs)],
        "i int, brief_title string, full_title string, organization_full_name string, start_date string",
    )
    got = {r["i"]: r["k"] for r in df.select("i", study_key().alias("k")).collect()}
    for i, (t, f) in enumerate(pairs):
        text = "|".join(["nan" if x is None else x for x in (t, f, "Org", "2020-01-01")])
        assert got[i] == hashlib.md5(text.encode("utf-8")).hexdigest()[:16]
