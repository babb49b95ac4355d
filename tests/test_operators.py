"""Operators against brute-force versions on small rows built here (odd rows included)."""

import random


from brute_force import variant_clusters as brute_clusters
from helpers import tables_dir
from trialkit.operators.components import connected_components
from trialkit.operators.dedup import keep_first
from trialkit.operators.indexing import with_later_min, with_row_index
from trialkit.operators.variants import variant_clusters
from trialkit.plans.loading import kept_studies, study_condition_pairs
from trialkit.sources.tables import read_raw_records


def test_keep_first_hot_key_and_copies(spark):
    rows = [("hot", i, f"v{i}") for i in range(5000, 0, -1)] + [("cold", 7, "a"), ("cold", 7, "a"), ("cold", 9, "b"), (None, 3, "n")]
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(7)
    got = {r["k"]: (r["o"], r["v"]) for r in keep_first(df, "k", "o").collect()}
    assert got == {"hot": (1, "v1"), "cold": (7, "a"), None: (3, "n")}


def test_row_index_matches_sorted_positions(spark):
    random.seed(3)
    values = [random.randint(0, 300) for _ in range(2000)]
    df = spark.createDataFrame([(v, f"x{v}") for v in values], "o long, t string").repartition(5)
    got = sorted((r["o"], r["i"]) for r in with_row_index(df, ["o"], "i", start=0, num_partitions=6).collect())
    assert [i for _, i in got] == list(range(len(values)))
    assert [o for o, _ in got] == sorted(values)


def test_row_index_dense_names(spark):
    names = ["beta", "alpha", "Zeta", "émile", "alpha2", "a", "Ω"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["i"] for r in with_row_index(df, ["n"], "i", num_partitions=3).collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}


def test_later_min_matches_brute_force(spark):
    random.seed(5)
    rows = [(i, random.randint(0, 20), random.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, o long, v long")
    got = {r["id"]: r["m"] for r in with_later_min(df, "o", "v", "m", num_partitions=4).collect()}
    for i, o, _ in rows:
        later = [v for _, o2, v in rows if o2 > o]
        assert got[i] == (min(later) if later else None)


def test_connected_components_chains_and_isolated(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    other = [("b", "c"), ("c", "d"), ("d", "b")]
    edges = spark.createDataFrame(chain[::-1] + other, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(edges, nodes).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(61))
    assert got["b"] == got["c"] == got["d"] == "b"
    assert got["lonely"] == "lonely"


def test_connected_components_long_path_with_small_ids_at_both_ends(spark):
    # Ids 0 and 1 sit at the ends; the ids between them fall towards node 1.
    path = [0, *range(400, 101, -1), 1]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(path, 0)


def test_connected_components_without_edges(spark):
    edges = spark.createDataFrame([(None, 1), (2, 2)], "src long, dst long")
    assert connected_components(edges).count() == 0


def test_variant_clusters_small_cases(spark):
    names = [
        "Diabetes Type 2", "diabetes type-2", "Diabetes Type 3", "diabetestype2x", "Asthma",
        "asthmaa", "Acute Asthma", "acute asthmas", "acute asthmass", "Leukaemia", "Leukemia", "X", "x!", None,
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: (r["cluster_name"], r["cluster_size"]) for r in variant_clusters(df, "n", 8).collect()}
    assert got == brute_clusters(names, 8)
    assert got["acute asthmass"] == ("Acute Asthma", 3)
    assert got["Diabetes Type 3"] == ("Diabetes Type 3", 1)


def test_variant_clusters_on_loaded_conditions(spark):
    kept = kept_studies(read_raw_records(spark, tables_dir("sf0.001")))
    names = [r[0] for r in study_condition_pairs(kept).select("condition_name").distinct().collect()]
    df = spark.createDataFrame([(n,) for n in names], "condition_name string")
    got = {r[0]: (r[1], r[2]) for r in variant_clusters(df, "condition_name", 8).collect()}
    assert got == brute_clusters(names, 8)


def test_row_index_spreads_a_run_of_copies(spark):
    rows = [(5, "copy")] * 3000 + [(1, "a"), (9, "z")]
    df = spark.createDataFrame(rows, "o long, t string")
    indexed = with_row_index(df, ["o"], "i", start=0, num_partitions=4)
    got = sorted((r["o"], r["i"]) for r in indexed.collect())
    assert [i for _, i in got] == list(range(len(rows)))
    assert got[0] == (1, 0) and got[-1] == (9, len(rows) - 1)
