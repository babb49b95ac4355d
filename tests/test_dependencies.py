"""Unique column sets and dependencies against a test of every set on small made-up tables."""

import random
from itertools import combinations

import pytest

from trialkit.plans import dependencies
from trialkit.plans.dependencies import column_dependencies

COLUMNS = ["a", "b", "c", "d", "e"]


def every_set_tested(rows):
    """(kind, determinant, dependent) of all minimal statements, by comparing all pairs of rows."""
    pairs = [{c for i, c in enumerate(COLUMNS) if x[i] == y[i]} for x, y in combinations(rows, 2)]
    found = set()
    for target in [None, *COLUMNS]:
        minimal = []
        for size in range(len(COLUMNS) + 1):
            for names in combinations([c for c in COLUMNS if c != target], size):
                if any(set(m) <= set(names) for m in minimal):
                    continue
                if all(target in same if target else False for same in pairs if set(names) <= same):
                    minimal.append(names)
        found |= {("dependency" if target else "unique", names, target) for names in minimal}
    return found


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_test_of_every_set(spark, seed):
    pick = random.Random(seed)
    rows = [(x := pick.choice(["u", "v", "", None]), x and x * 2, pick.choice("pqrst"), pick.choice("klm"), pick.choice(["only", "only", None][: 1 + seed])) for _ in range(12)]
    if seed == 3:
        rows.append(rows[0])  # two equal rows: nothing is unique
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, " + ", ".join(f"{c} string" for c in COLUMNS))
    found = column_dependencies(table, COLUMNS, "id").collect()
    assert {(r.kind, tuple(r.determinant), r.dependent) for r in found} == every_set_tested(rows)
    assert len(found) == len(every_set_tested(rows))


def test_an_empty_table_contradicts_nothing(spark):
    table = spark.createDataFrame([], "id long, a string, b string")
    found = {(r.kind, tuple(r.determinant), r.dependent) for r in column_dependencies(table, ["a", "b"], "id").collect()}
    assert found == {("unique", (), None), ("dependency", (), "a"), ("dependency", (), "b")}


def made_up(spark):
    pick = random.Random(5)
    rows = [tuple(pick.choice(v) for v in ("uv", "xyz", "pqrst", "klmno", "ab")) for _ in range(14)]
    return rows, spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, " + ", ".join(f"{c} string" for c in COLUMNS))


def test_only_sets_of_the_answer_are_tested_over_all_rows(spark, monkeypatch):
    rows, table = made_up(spark)
    tested, real = [], dependencies._contradictions
    monkeypatch.setattr(dependencies, "_contradictions", lambda r, n, claims: tested.extend(claims) or real(r, n, claims))
    found = column_dependencies(table.coalesce(1), COLUMNS, "id").collect()
    assert sorted(tested) == sorted({sum(1 << COLUMNS.index(c) for c in r.determinant) for r in found})


def test_contradictions_that_no_task_sees_are_found(spark, monkeypatch):
    rows, table = made_up(spark)
    monkeypatch.setattr(dependencies, "_found_in_tasks", lambda *_: set())
    found = column_dependencies(table, COLUMNS, "id").collect()
    assert {(r.kind, tuple(r.determinant), r.dependent) for r in found} == every_set_tested(rows)
