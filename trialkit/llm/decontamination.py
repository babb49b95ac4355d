"""Benchmark text inside training documents, found by exact word windows.

Hashes of the benchmark's windows go to every task as a set; each task slides over
its own documents' words and looks up a hash of three words of every window.  Only
windows found there leave the scan, and all their words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import row_ref, stored
from trialkit.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark windows in the set that tasks receive; a larger benchmark is looked up block by block.
WINDOWS_AT_ONCE = 200_000
MAX_HIT_SHARE = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UP_TO_WORD_END = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; other letters keep their case.  Null has none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``window`` (the words), ``length``, ``code`` and ``items`` (ids as text).

    An item of fewer words than a window is one window; an item without words has none.
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    words = benchmark.select(item.alias("item"), normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = words.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    windows = starts.select("item", F.slice("words", F.col("start") + 1, window_words).alias("window"))
    hashed = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    hashed = hashed.withColumn("length", F.size("window"))
    return hashed.withColumn("code", _window_code("window", F.lit(0), F.col("length")))


def _window_code(words: str, start: Column, length: Column) -> Column:
    """Hash of the first, middle and last of the ``length`` words from ``start``."""
    middle = start + F.floor(length / 2).cast("int")
    return F.xxhash64(F.get(words, start), F.get(words, middle), F.get(words, start + length - 1))


def _found_windows(length: int, codes: list[int]) -> Column:
    """Start and words of the windows of ``words`` whose hash is among ``codes``."""
    middle, last = length // 2, length - 1
    known = ",".join(f"{code}L" if code > -(1 << 63) else "bigint('-9223372036854775808')" for code in codes)
    return F.expr(f"""
        CASE WHEN size(words) >= {length} THEN
            transform(
                filter(
                    sequence(0, size(words) - {length}),
                    i -> xxhash64(get(words, i), get(words, i + {middle}), get(words, i + {last})) IN ({known})
                ),
                i -> struct(i AS start, slice(words, i + 1, {length}) AS window)
            )
        ELSE array() END""")


def scan_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``ref``, ``n_words`` and ``hits`` (start and words of benchmark windows) of every document.

    ``block`` numbers the part of the benchmark that was looked up; block 0 holds
    every row of ``docs``, the others only those with hits.
    """
    blocks = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    words = docs.select(row_ref().alias("ref"), normalised_words(F.col("text")).alias("words"))
    none = F.array().cast("array<struct<start: int, window: array<string>>>")
    scans = []
    for block in range(blocks):
        codes: dict[int, set[int]] = {}
        for row in windows.where(F.pmod("code", F.lit(blocks)) == block).select("length", "code").collect():
            codes.setdefault(row["length"], set()).add(row["code"])
        found = F.concat(none, *[_found_windows(length, sorted(of_length)) for length, of_length in codes.items()])
        scan = words.select("ref", F.size("words").cast("long").alias("n_words"), found.alias("hits"), F.lit(block).alias("block"))
        scans.append(scan.where(F.size("hits") > 0) if block else scan)
    return stored(reduce(DataFrame.unionByName, scans))


def benchmark_hits(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Documents with benchmark windows: ``ref``, ``items`` (sorted ids), ``spans`` (start, end word), ``n_hit`` words."""
    found = scanned.select("ref", F.explode("hits").alias("hit")).select("ref", "hit.*")
    span = F.struct(F.col("start"), (F.col("start") + F.size("window")).alias("end"))
    grouped = (
        found.join(windows.select("window", "items"), "window")
        .groupBy("ref")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return grouped.withColumn("n_hit", covered)


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_hit_share: float = MAX_HIT_SHARE
) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out; documents mostly made of them go.

    All other columns and texts without hits stay as they are; null and empty texts have no hits.
    """
    rows = docs.select(row_ref().alias("ref"), F.struct(*docs.columns).alias("doc"))
    windows = stored(benchmark_windows(benchmark, window_words))
    joined = rows.join(benchmark_hits(scan_documents(docs, windows), windows), "ref", "left").withColumn(
        "pieces", F.when(F.col("n_hit") > 0, F.regexp_extract_all("doc.text", F.lit(UP_TO_WORD_END), F.lit(0)))
    )
    clean = F.filter("pieces", lambda _, i: ~F.exists("spans", lambda span: (i >= span["start"]) & (i < span["end"])))
    rest = F.substring("doc.text", F.length(F.array_join("pieces", "")) + 1, F.length("doc.text"))
    text = F.when(F.col("pieces").isNull(), F.col("doc.text")).otherwise(F.concat(F.array_join(clean, ""), rest))
    kept = joined.where(F.col("n_hit").isNull() | (F.col("n_hit") <= max_hit_share * F.size("pieces")))
    return kept.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which benchmark items occur in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    windows = stored(benchmark_windows(read_table(spark, tables_dir, "benchmark")))
    scanned = scan_documents(docs, windows)
    items = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.where("block = 0").join(benchmark_hits(scanned, windows), "ref", "left").select(
        F.col("ref.id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
