"""Studies that were probably registered twice, with a match probability learned from the data.

Pairs are compared in five fields.  How many pairs agree in which fields is worked
out from the sizes of groups of equal values, without forming any pair.  Those
counts, at most one for each combination of fields, teach a mixture of two classes
how often matches and other pairs agree in each field.  Only the pairs whose
combination makes a match likely are then formed, by joining on the fields agreed in.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.conditions import split_conditions
from trialkit.functions.text import fold_alnum
from trialkit.operators.lineage import checkpoint
from trialkit.plans.loading import kept_studies
from trialkit.sources.tables import literal_rows, read_raw_records

FIELDS = ("brief_title", "full_title", "org_name", "start_date", "conditions")
# Pairs are candidates if they agree in all fields of one of these sets.
CANDIDATES = (frozenset({"brief_title"}), frozenset({"org_name", "full_title"}), frozenset({"org_name", "start_date"}))
MIN_PROBABILITY = 0.5
TOLERANCE = 1e-9


def comparison_fields(kept: DataFrame) -> DataFrame:
    """The compared fields of each study as 64-bit hashes, null where there is nothing to compare."""
    texts = {c: F.nullif(fold_alnum(c), F.lit("")) for c in ("brief_title", "full_title", "org_name")}
    names = F.array_sort(split_conditions("conditions"))
    values = texts | {"start_date": F.col("start_date"), "conditions": F.when(F.size(names) > 0, names)}
    return kept.select("study_key", *[F.when(v.isNotNull(), F.xxhash64(v)).alias(c) for c, v in values.items()])


def agreement_counts(studies: DataFrame) -> dict[frozenset, int]:
    """Number of candidate pairs by the exact set of fields they agree in."""
    sets = [frozenset(s) for n in range(1, len(FIELDS) + 1) for s in combinations(FIELDS, n) if any(c <= set(s) for c in CANDIDATES)]
    keys = [F.when(reduce(Column.__and__, [F.col(f).isNotNull() for f in s]), F.struct(F.lit(i).alias("i"), F.xxhash64(*sorted(s)).alias("key"))) for i, s in enumerate(sets)]
    groups = studies.select(F.explode(F.array_compact(F.array(*keys))).alias("at")).groupBy("at.i", "at.key").agg(F.count(F.lit(1)).alias("n"))
    pairs = groups.where("n > 1").groupBy("i").agg(F.sum(F.expr("cast(n as decimal(38,0)) * (n - 1) div 2")).alias("pairs"))
    at_least = {sets[r["i"]]: int(r["pairs"]) for r in pairs.collect()}
    exact: dict[frozenset, int] = {}
    for s in sorted(sets, key=len, reverse=True):
        exact[s] = at_least.get(s, 0) - sum(n for larger, n in exact.items() if s < larger)
    return {s: n for s, n in exact.items() if n}


def match_probabilities(counts: dict[frozenset, int]) -> dict[frozenset, float]:
    """Probability of a match for each set of agreeing fields, by expectation maximisation."""
    if not counts:
        return {}
    agrees = np.array([[f in s for f in FIELDS] for s in counts], float)
    pairs = np.array(list(counts.values()), float)
    share, rates = np.array([0.5, 0.5]), np.array([[0.9] * len(FIELDS), [0.1] * len(FIELDS)])

    def memberships():
        likely = share * np.stack([np.prod(np.where(agrees > 0, r, 1 - r), axis=1) for r in rates], 1)
        return likely / likely.sum(axis=1, keepdims=True)

    while True:
        weights = memberships() * pairs[:, None]
        total = weights.sum(axis=0)
        new_share = total / pairs.sum()
        # A class that has lost all pairs keeps its rates.
        new_rates = np.where(total[:, None] > 0, weights.T @ agrees / np.maximum(total, 1e-300)[:, None], rates)
        moved = max(np.abs(new_share - share).max(), np.abs(new_rates - rates).max())
        share, rates = new_share, new_rates
        if moved <= TOLERANCE:
            return dict(zip(counts, memberships()[:, 0].tolist()))


def duplicate_studies(kept: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Pairs of studies (study_a < study_b) that match with at least ``min_probability``."""
    studies = checkpoint(comparison_fields(kept))
    likely = {s: p for s, p in match_probabilities(agreement_counts(studies)).items() if p >= min_probability}
    if not likely:
        return literal_rows(kept.sparkSession, [], [("study_a", "string"), ("study_b", "string"), ("match_probability", "double")])
    smallest = [s for s in likely if not any(other < s for other in likely)]
    bit = {f: 1 << i for i, f in enumerate(FIELDS)}
    number = {s: sum(bit[f] for f in s) for s in likely}
    # A pair is taken from the first join that forms it.
    first = {s: next(i for i, small in enumerate(smallest) if small <= s) for s in likely}
    found = []
    for i, fields in enumerate(smallest):
        a, b = studies.alias("a"), studies.alias("b")
        same = reduce(Column.__and__, [F.col(f"a.{f}") == F.col(f"b.{f}") for f in sorted(fields)])
        agreed = sum((F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), bit[f]).otherwise(0) for f in FIELDS), F.lit(0))
        pairs = a.join(b, same & (F.col("a.study_key") < F.col("b.study_key")))
        probability = reduce(lambda c, s: c.when(F.col("agreed") == number[s], F.lit(likely[s])), [s for s in likely if first[s] == i], F)
        pairs = pairs.select(F.col("a.study_key").alias("study_a"), F.col("b.study_key").alias("study_b"), agreed.alias("agreed"))
        found.append(pairs.select("study_a", "study_b", probability.alias("match_probability")).where("match_probability is not null"))
    return reduce(DataFrame.unionByName, found)


def duplicate_studies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded studies that were probably registered twice."""
    return duplicate_studies(kept_studies(read_raw_records(spark, tables_dir)))
