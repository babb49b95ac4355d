"""Which columns together identify a row, and which columns determine others.

Rows that agree in some columns but differ in others disprove statements: if
they differ in column ``a``, then the columns they agree in do not determine
``a``.  The search keeps such findings and tests only the smallest column sets
that none of them rules out.

Two rows are enough for a finding, so tasks first search the rows they hold, as
they lie and then brought together by the columns with the most values.  What
no task can disprove is tested over all rows, with two hashes per row and set.
The search ends when every smallest set has passed that test.

The driver holds findings and sets as bit masks, of which a table has at most
2 ** columns; rows stay on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.operators.dedup import keep_first
from trialkit.operators.lineage import checkpoint
from trialkit.plans.loading import STUDY_COLUMNS, conform_studies, fingerprint
from trialkit.sources.tables import literal_rows, read_raw_records

MAX_COLUMNS = 16
# Column sets tested over all rows in one pass; each sends a short row per input row through the shuffle.
SETS_AT_ONCE = 12
# Column sets that a task tries before it looks again which are left.
SETS_SEARCHED = 24
# Rows that a task searches together.
ROWS_AT_ONCE = 1 << 17
# Contradicting groups of a set that are looked at more closely in one pass.
GROUPS_SHOWN = 64


def _hash(column: str):
    """A 64-bit hash of a value; a null differs from every text."""
    return F.xxhash64(F.col(column).isNull(), F.col(column))


def _pairs(values: list[np.ndarray], columns: int) -> list[int]:
    """Masks of the columns in which neighbours differ when rows are sorted by the set ``columns``."""
    group = np.zeros(len(values[0]), np.int64)
    for i, v in enumerate(values):
        if columns >> i & 1:
            group = (group ^ v) * -0x61C8864680B583EB
    order = np.argsort(group)
    same = np.flatnonzero(group[order[1:]] == group[order[:-1]])
    one, other = order[same], order[same + 1]
    differ = np.zeros(len(same), np.int64)
    for i, v in enumerate(values):
        differ |= (v[one] != v[other]).astype(np.int64) << i
    return np.unique(differ).tolist()


def _search_task(n: int, known: set[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(values, findings):
        # Single columns and all but one: both ends of the lattice rule out most sets between them.
        tested, waiting = set(), {0, *(1 << i for i in range(n)), *((1 << n) - 1 ^ 1 << i for i in range(n))}
        while waiting:
            now = sorted(waiting, key=int.bit_count)[-SETS_SEARCHED:]
            for columns in now:
                findings.update(_pairs(values, columns))
            tested.update(now)
            waiting = {s for target in range(n + 1) for s in _smallest_sets(n, target, findings)} - tested

    def searched(batches):
        findings, held, size = set(known), [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS_AT_ONCE:
                search([c.to_numpy() for c in pa.Table.from_batches(held).columns], findings)
                held, size = [], 0
        if size:
            search([c.to_numpy() for c in pa.Table.from_batches(held).columns], findings)
        yield pa.RecordBatch.from_arrays([pa.array(sorted(findings - known), pa.int64())], ["differ"])

    return searched


def _found_in_tasks(rows: DataFrame, n: int, known: set[int]) -> set[int]:
    """Masks of the columns in which two rows of one task differ, as far as they rule out more than ``known`` does."""
    return {r[0] for r in rows.mapInArrow(_search_task(n, known), "differ long").distinct().collect()}


def _contradictions(rows: DataFrame, n: int, claims: dict[int, int]) -> tuple[set[int], set[int]]:
    """The sets of ``claims`` (set: mask of columns it may determine) that some rows contradict, and the
    masks of the columns in which such rows differ; bit ``n`` is the key.

    Each task reduces its rows first, so a value that most rows share makes no large group.
    """
    names = [f"c{i}" for i in range(n + 1)]

    def of(mask: int):
        return F.xxhash64(F.lit(mask), *[c for i, c in enumerate(names) if mask >> i & 1])

    def spread(*kept: str) -> DataFrame:
        groups = [F.struct(F.lit(s).alias("set"), of(s).alias("group"), of(t).alias("rest")) for s, t in claims.items()]
        return rows.select(F.explode(F.array(*groups)).alias("claim"), *kept).select("claim.*", *kept)

    ends = spread().groupBy("set", "group").agg(F.min("rest").alias("least"), F.max("rest").alias("most")).where("least != most")
    shown = ends.groupBy("set", F.pmod("group", F.lit(GROUPS_SHOWN)).alias("part")).agg(F.min("group").alias("group"))
    broken = [(r["set"], r["group"]) for r in shown.collect()]
    if not broken:
        return set(), set()
    few = literal_rows(rows.sparkSession, broken, [("set", "int"), ("group", "bigint")])
    members = spread(*names).join(F.broadcast(few), ["set", "group"]).groupBy("set", "group")
    differ = sum((F.when(F.min(c) != F.max(c), 1 << i).otherwise(0) for i, c in enumerate(names)), F.lit(0))
    return {s for s, _ in broken}, {r[0] for r in members.agg(differ.alias("differ")).select("differ").distinct().collect()}


def _smallest_sets(n: int, target: int, findings: Iterable[int]) -> list[int]:
    """The smallest sets of other columns that no finding stops from determining ``target``."""
    sets = np.arange(1 << n)
    holds = np.ones(1 << n, bool) if target == n else sets >> target & 1 == 0
    about = sorted((d for d in findings if d >> target & 1), key=int.bit_count)
    for differ in about:
        if holds[(1 << n) - 1 & ~differ]:  # else a smaller finding rules out the same sets
            holds &= sets & differ != 0
    smallest = holds.copy()
    for i in range(n):
        has = sets >> i & 1 == 1
        smallest[has] &= ~holds[sets[has] ^ (1 << i)]
    return np.flatnonzero(smallest).tolist()


def column_dependencies(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """All smallest sets of ``columns`` that are unique or determine another column, over every row.

    ``kind`` is 'unique' (no two rows agree in ``determinant``) or 'dependency' (rows
    that agree in it also agree in ``dependent``).  Nulls equal each other.  ``key`` must
    be unique; it only tells rows apart.  A column with one value is determined by the
    empty set, and in a table of at most one row everything is.
    """
    columns, n = sorted(columns), len(columns)
    if n > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be searched, not {n}")
    hashed = checkpoint(rows.select(*[_hash(c).alias(f"c{i}") for i, c in enumerate([*columns, key])]))
    findings = _found_in_tasks(hashed, n, set())
    passed: set[tuple[int, int]] = set()
    values = hashed.agg(*[F.approx_count_distinct(f"c{i}") for i in range(n)]).first() if n else []
    by_values = sorted(range(n), key=lambda i: values[i])
    while True:
        smallest = {target: _smallest_sets(n, target, findings) for target in range(n + 1)}
        claims: dict[int, int] = {}
        for target, sets in smallest.items():
            for s in sets:
                if (s, target) not in passed:
                    claims[s] = claims.get(s, 0) | 1 << target
        if not claims:
            break
        if by_values:
            together = f"c{by_values.pop()}"
            more = _found_in_tasks(hashed.repartition(together).sortWithinPartitions(together), n, findings)
            findings |= more
            if not more:
                by_values = []
            continue
        now = dict(sorted(claims.items(), key=lambda c: (c[0].bit_count(), c[0]))[:SETS_AT_ONCE])
        broken, masks = _contradictions(hashed, n, now)
        if masks <= findings:  # nothing new: no set is broken, or only hashes met
            broken = set()
        findings |= masks
        passed.update((s, target) for s, targets in now.items() if s not in broken for target in range(n + 1) if targets >> target & 1)
    found = [
        ("unique" if target == n else "dependency", [c for i, c in enumerate(columns) if s >> i & 1], None if target == n else columns[target])
        for target, sets in smallest.items()
        for s in sets
    ]
    return literal_rows(rows.sparkSession, found, [("kind", "string"), ("determinant", "array<string>"), ("dependent", "string")])


# ---------------------------------------------------------------- entry points


def column_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate keys and column dependencies of a fresh load's studies."""
    columns = [c for c in STUDY_COLUMNS if c != "study_key"]
    # Equal values have equal hashes, so the load's keep-first need not move the texts.
    records = conform_studies(fingerprint(read_raw_records(spark, tables_dir)))
    hashed = records.select("study_key", "record_id", F.struct(*[_hash(c).alias(c) for c in columns]).alias("values"))
    return column_dependencies(keep_first(hashed, "study_key", "record_id").select("study_key", "values.*"), columns, "study_key")
