"""Mixing sources to target weights with Pareto order sampling.

A source's target divided by its size is the number of copies each of its
documents should get on average.  Whole copies are certain.  The remaining part is
the chance of one more copy: documents are ranked by random odds divided by their
inclusion odds, and the lowest ranks are taken until the source's words are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.llm.storage import row_ref, stored
from trialkit.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
RANK_BUCKETS = 4096


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``total_share`` of all sizes by them.  A target stops at ``max_copies`` times the
    source's size and the excess is shared again: sources fill up in the order of
    limit to weight, so running totals in that order say which ones are full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.select("*", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    ranked = ranked.withColumn("most", max_copies * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    shared = ranked.select(
        "*",
        (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))).alias("rest"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("weights_left"),
    ).withColumn("level", F.col("rest") / F.col("weights_left"))
    # The first source whose limit is above its share sets the level for all that are not full.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return shared.select("source", "source_size", F.coalesce(F.least("most", level["level"] * F.col("weight")), "most").alias("target"))


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights=SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): ref, size, source_size, target, copies.

    Longer documents have somewhat higher inclusion odds.  The last place goes to the
    document whose size closes the gap to the target best.  The result depends only on
    ids, texts and ``seed``.  Null and empty texts have size zero and are never drawn;
    rows equal in doc_id and text are drawn together; an empty table gives no rows.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), "ref"), F.lit(1 << 52))
    chance = (bits + 0.5) / float(1 << 52)
    # Inclusion odds up to a factor that all documents of a source share and that leaves their order alone.
    preference = F.log(F.col("size") + 2.0)
    odds = chance / (1 - chance) / preference
    sized = stored(
        docs.select(row_ref().alias("ref"), F.struct("source").alias("host"), _words(F.col("text")).alias("size")).withColumn("rank", odds)
    )
    sizes = sized.groupBy("host").agg(F.sum("size").alias("source_size")).select("host", F.col("host.source").alias("source"), "source_size")
    targets = source_targets(sizes.drop("host"), weights, total_share, max_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-12)
    sources = stored(
        targets.select(F.struct("source").alias("host"), "source_size", "target", whole.alias("whole")).withColumn(
            "open", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
        )
    )
    # Running totals of words by rank: first over buckets of ranks, then inside the bucket where the target is reached.
    bucket = F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS)
    drawn = sized.where("size > 0").withColumn("bucket", bucket)
    totals = drawn.groupBy("host", "bucket").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("host").orderBy("bucket")
    reached = totals.withColumn("end", F.sum("words").over(up_to)).join(sources.select("host", "open"), "host")
    last = stored(reached.where("end > open").groupBy("host").agg(F.min(F.struct("bucket", (F.col("end") - F.col("words")).alias("before"), "open")).alias("last")))
    inside = drawn.join(last, "host").where(F.col("bucket") == F.col("last.bucket"))
    by_rank = Window.partitionBy("host").orderBy("rank", "ref")
    running = inside.withColumn("end", F.col("last.before") + F.sum("size").over(by_rank))
    place = F.struct("rank", "ref")
    cuts = running.groupBy("host").agg(
        F.max(F.when(F.col("end") <= F.col("last.open"), place)).alias("cut"),
        F.max(F.when(F.col("end") <= F.col("last.open"), F.col("end"))).alias("full"),
        F.first("last").alias("last"),
    )
    cuts = stored(cuts.select("host", "cut", "last", (F.col("last.open") - F.coalesce("full", "last.before")).alias("gap")))
    beyond = (F.col("bucket") > F.col("last.bucket")) | ((F.col("bucket") == F.col("last.bucket")) & (F.col("cut").isNull() | (place > F.col("cut"))))
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        drawn.join(cuts, "host").where(beyond & (miss < F.col("gap"))).groupBy("host").agg(F.min(F.struct(miss, "rank", "ref")).alias("closing"))
    )
    plan = stored(sources.join(cuts.drop("gap"), "host", "left").join(closing, "host", "left"))
    rows = sized.withColumn("bucket", bucket).join(plan, "host")
    extra = (F.col("open") > 0) & (F.col("size") > 0) & (F.col("last").isNull() | ~beyond | F.col("ref").eqNullSafe(F.col("closing.ref")))
    return rows.select("ref", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).cast("int").alias("copies"))


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each; other columns as they are."""
    copies = mix_sources(docs, **options).where("copies > 0").select("ref", "copies").distinct()
    rows = docs.select(row_ref().alias("ref"), F.struct(*docs.columns).alias("doc"))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"]
    return rows.join(copies, "ref").select(*columns, "copies")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(docs).select(F.col("ref.id").alias("doc_id"), "size", "source_size", "target", taken)
