"""Clustering names that are spelling or punctuation variants of each other.

Two names are linked when their folded forms (lower case, letters and digits
only) are equal, or when both folded forms have at least ``min_length``
characters, carry the same digits in the same order and are one edit apart
(one inserted, deleted or replaced character).  Clusters are connected
components of these links.

No pairs are enumerated:

* names with equal folded forms share one graph node, the folded form;
* a replacement at position ``i`` leaves the same "form without position i"
  in both strings.  Forms are grouped by (position, digits, form without that
  position); every member of such a group differs from the others at that
  position only, so linking each member to the group's smallest member is
  exact.  Groups with a single member add nothing and are dropped;
* an insertion or deletion makes the shorter form equal to the longer one
  minus one character; those deletions are equi-joined with the set of
  folded forms, giving one edge per true neighbour.

Connected components run over the folded forms that have any edge; names
then take the smallest name of their component as the cluster name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.functions.text import digits_of, fold_alnum
from trialkit.operators.components import connected_components
from trialkit.operators.lineage import checkpoint


def variant_edges(folds: DataFrame, min_length: int) -> DataFrame:
    """Edges ``(src, dst)`` between folded forms one edit apart (same digits, both long enough)."""
    folds = folds.withColumns({"digits": digits_of("folded"), "flen": F.length("folded")})
    long_forms = folds.where(F.col("flen") >= min_length)
    positions = long_forms.select(
        "folded", "digits", "flen", F.explode(F.sequence(F.lit(1), F.col("flen"))).alias("i")
    ).withColumn("rest", F.concat(F.expr("substring(folded, 1, i - 1)"), F.expr("substring(folded, i + 1, flen)")))

    slot = ["i", "digits", "rest"]
    heads = (
        positions.groupBy(*slot)
        .agg(F.min("folded").alias("head"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    replace_edges = positions.join(heads, slot).where(F.col("folded") != F.col("head")).select(
        F.col("folded").alias("src"), F.col("head").alias("dst")
    )
    shorter = long_forms.select(F.col("folded").alias("rest"), "digits")
    indel_edges = (
        positions.where(F.col("flen") > min_length)
        .join(shorter, ["rest", "digits"])
        .select(F.col("folded").alias("src"), F.col("rest").alias("dst"))
    )
    return replace_edges.unionByName(indel_edges)


def variant_clusters(names: DataFrame, name_col: str, min_length: int) -> DataFrame:
    """Return ``(name_col, cluster_name, cluster_size)`` for every distinct non-null name."""
    base = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    # Distinct names are few next to the rows they come from: materialise them once.
    base = checkpoint(base.withColumn("folded", fold_alnum("name")))
    edges = variant_edges(base.select("folded").distinct(), min_length)
    components = connected_components(edges)
    labelled = base.join(components, base.folded == components.node, "left").select(
        "name", F.coalesce("component", "folded").alias("component")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("name").alias("cluster_name"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(clusters, "component").select(
        F.col("name").alias(name_col), "cluster_name", "cluster_size"
    )
