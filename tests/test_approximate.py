"""Approximate summaries stay within their error bounds of the exact answers."""

import pytest

from helpers import tables_dir, duckdb_rows
from trialkit.plans import approximate
from trialkit.plans.loading import REGISTRY_STUDIES_SQL, STUDY_CONDITION_PAIRS_SQL
from trialkit.plans.sql_rules import loaded_ctes

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_two_percent(spark, scale):
    d = tables_dir(scale)
    got = {r["metric"]: r["approx_value"] for r in approximate.approx_distinct_counts_job(spark, d).collect()}
    _, [(studies, orgs)] = duckdb_rows(f"SELECT count(DISTINCT study_key), count(DISTINCT org_name) FROM ({REGISTRY_STUDIES_SQL})", d)
    _, [(names,)] = duckdb_rows(f"SELECT count(DISTINCT condition_name) FROM ({STUDY_CONDITION_PAIRS_SQL})", d)
    for metric, exact in (("studies", studies), ("organizations", orgs), ("conditions", names)):
        assert abs(got[metric] - exact) <= 0.02 * exact, (metric, got[metric], exact)


@pytest.mark.parametrize("scale", SCALES)
def test_top_conditions_within_bounds(spark, scale):
    d = tables_dir(scale)
    got = {r["condition_name"]: r["approx_studies"] for r in approximate.approx_top_conditions_job(spark, d).collect()}
    _, exact_rows = duckdb_rows(f"SELECT condition_name, count(*) FROM ({STUDY_CONDITION_PAIRS_SQL}) GROUP BY 1", d)
    _, [(n,)] = duckdb_rows(f"SELECT count(*) FROM ({REGISTRY_STUDIES_SQL})", d)
    exact = dict(exact_rows)
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for name, approx in got.items():
        assert abs(approx - exact[name]) <= 0.001 * n
        assert exact[name] >= c20 - 0.002 * n
    for name, c in exact.items():
        if c > c20 + 0.002 * n:
            assert name in got


@pytest.mark.parametrize("scale", SCALES)
def test_day_quantiles_within_rank_error(spark, scale):
    d = tables_dir(scale)
    got = {r["overall_status"]: r for r in approximate.approx_days_since_start_quantiles_job(spark, d).collect()}
    _, rows = duckdb_rows(
        f"WITH {loaded_ctes()} SELECT overall_status, DATE '2026-02-19' - start_date FROM studies WHERE start_date IS NOT NULL", d
    )
    groups = {}
    for status, days in rows:
        groups.setdefault(status, []).append(days)
    assert set(got) == set(groups)
    for status, values in groups.items():
        values.sort()
        n = len(values)
        assert got[status]["dated_studies"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[status][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(r - q * n) for r in positions) <= 0.01 * n + 1, (status, q)
