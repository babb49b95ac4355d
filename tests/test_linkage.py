"""Duplicate studies against a comparison of all pairs.  The studies are made up for the test."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from trialkit.plans import linkage

SCHEMA = "study_key string, brief_title string, full_title string, org_name string, start_date date, conditions string"


def compared(row):
    def fold(text):
        return "".join(c for c in text.lower() if c.isalnum()) if text else None

    names = frozenset(n.strip().lower() for n in (row[5] or "").split(",") if len(n.strip()) > 2)
    return fold(row[1]) or None, fold(row[2]) or None, fold(row[3]) or None, row[4], names or None


def all_pairs(rows):
    """Matching pairs by learning from every candidate pair singly."""
    fields, found = {r[0]: compared(r) for r in rows}, {}
    for a, b in combinations(sorted(fields), 2):
        x = tuple(int(p is not None and p == q) for p, q in zip(fields[a], fields[b]))
        if x[0] or x[2] and (x[1] or x[3]):
            found[a, b] = x
    share, m, u = 0.5, [0.9] * 5, [0.1] * 5
    counts = Counter(found.values())

    def chance(x):
        p, q = share, 1 - share
        for agrees, mi, ui in zip(x, m, u):
            p, q = p * (mi if agrees else 1 - mi), q * (ui if agrees else 1 - ui)
        return p / (p + q)

    moved = 1
    while moved > 1e-9:
        w = {x: (n * chance(x), n * (1 - chance(x))) for x, n in counts.items()}
        inside, outside = (sum(v[k] for v in w.values()) for k in (0, 1))
        new = [inside / (inside + outside)] + [sum(v[0] for x, v in w.items() if x[i]) / inside for i in range(5)]
        new += [sum(v[1] for x, v in w.items() if x[i]) / outside for i in range(5)]
        moved = max(abs(a - b) for a, b in zip(new, [share, *m, *u]))
        share, m, u = new[0], new[1:6], new[6:]
    return {pair: chance(x) for pair, x in found.items() if chance(x) >= 0.5}


def test_equals_all_pairs(spark):
    rng, rows = random.Random(3), []
    for i in range(150):
        title, day = f"Study {i} of {rng.choice('abc')}", date(2020, 1, 1 + rng.randrange(20))
        row = [f"k{i:03}", title, f"{title} in full", f"Sponsor {rng.randrange(8)}", day, f"cond {rng.randrange(20)}, other"]
        rows.append(tuple(row))
        if i % 5 == 0:
            row[0], row[1 + rng.randrange(5)] = f"m{i:03}", None
            row[1] = row[1] and row[1].upper() + "!"
            rows.append(tuple(row))
    got = {(r.study_a, r.study_b): r.match_probability for r in linkage.duplicate_studies(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = all_pairs(rows)
    assert got == pytest.approx(expected, abs=1e-6) and len(got) >= 25
    planted = {(f"k{i:03}", f"m{i:03}") for i in range(0, 150, 5)}
    assert len(planted & set(got)) >= 0.9 * len(planted) and len(set(got) - planted) <= 3


def test_no_candidates(spark):
    rows = [("a", None, None, None, None, None), ("b", None, "", "!", None, None)]
    assert linkage.duplicate_studies(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert linkage.duplicate_studies(spark.createDataFrame([], SCHEMA)).columns == ["study_a", "study_b", "match_probability"]
