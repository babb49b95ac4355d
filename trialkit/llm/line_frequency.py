"""Quality rules for documents: per-document checks, and lines that a host repeats across its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import stored
from trialkit.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate if more than this share of a host's documents, and at least so many, hold it.
MAX_LINE_SHARE = 0.05
MIN_LINE_DOCUMENTS = 20
# A document is depleted if fewer than this share of its words is left without boilerplate.
MIN_SHARE_LEFT = 0.5

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def line_key(line: Column) -> Column:
    """Hash of a line without regard to letter case, digits and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))


def frequent_lines(docs: DataFrame, max_share: float = MAX_LINE_SHARE, min_documents: int = MIN_LINE_DOCUMENTS) -> DataFrame:
    """``host`` and ``boilerplate``: the lines found in too many distinct documents of the host.

    Exact copies of a document count once.  A host has at most 1 / ``max_share``
    times the lines of an average document here, however large it is.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        F.struct("source").alias("host"), F.xxhash64("text").alias("copy"), F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines")
    )
    keys = texts.select("host", "copy", F.array_distinct(F.transform("lines", line_key)).alias("keys"))
    documents = keys.groupBy("host").agg(F.countDistinct("copy").alias("documents"))
    counts = keys.select("host", "copy", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.countDistinct("copy").alias("n"))
    common = stored(counts.where(F.col("n") >= min_documents)).join(documents, "host").where(F.col("n") > max_share * F.col("documents"))
    return stored(common.groupBy("host").agg(F.collect_set("key").alias("boilerplate")))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, also inside lambdas and wherever Spark moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word runs that occur more than once, overlaps counted once."""

    def runs(of: Column) -> Column:
        starts = F.when(F.size(of) >= 3, F.sequence(F.lit(0), F.size(of) - 3)).otherwise(F.array().cast("array<int>"))
        run = lambda at: F.struct(F.xxhash64(*[F.get(of, at + k) for k in range(3)]).alias("run"), at.alias("at"))
        return F.sort_array(F.transform(starts, run))

    def covered(ordered: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return x["run"].eqNullSafe(F.get(ordered, i - 1)["run"]) | x["run"].eqNullSafe(F.get(ordered, i + 1)["run"])

        # Each run covers three words; runs closer than that share some.
        return F.aggregate(
            F.sort_array(F.transform(F.filter(ordered, repeats), lambda x: x["at"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(at - done["last"], F.lit(3))).alias("n")),
            lambda done: done["n"],
        )

    return _bound(words, lambda of: _bound(runs(of), covered))


def with_quality(docs: DataFrame, **limits) -> DataFrame:
    """Columns ``doc`` (the row), its measures, ``base_failed``, ``clean_text`` and ``kept``.

    ``clean_text`` lacks the boilerplate lines of the document's host (``source``;
    null is a host of its own).  A document is kept if it has ``MIN_WORDS`` words, at
    most half of them in repeated three-word runs, and enough text without
    boilerplate.  Null and empty texts have no words and are rejected; repeated rows
    are judged alike; an empty table gives no rows.
    """
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    rows = docs.select(F.struct("source").alias("host"), F.struct(*docs.columns).alias("doc"))
    judged = rows.join(frequent_lines(docs, **limits), "host", "left").select(
        "doc", "boilerplate", words_of(F.col("doc.text")).alias("words"), F.filter(lines, lambda x: x.rlike(WORD)).alias("worded")
    )
    clean = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("boilerplate", line_key(x)) | ~x.rlike(WORD)), "\n")
    measured = judged.select(
        "doc",
        "boilerplate",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("doc.text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.when(F.col("boilerplate").isNull(), F.col("doc.text")).otherwise(clean).alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.when(F.col("boilerplate").isNull(), F.col("n_words")).otherwise(F.size(words_of(F.col("clean_text"))))
    kept = ~failed & (left >= MIN_SHARE_LEFT * F.col("n_words"))
    return measured.select("*", failed.alias("base_failed"), kept.alias("kept")).drop("boilerplate")


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their host's boilerplate lines; other columns as they are."""
    kept = with_quality(docs, **limits).where("kept")
    return kept.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return with_quality(docs).select("doc.doc_id", *measures)
