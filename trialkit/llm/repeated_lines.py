"""Removal of passages that an earlier document already holds, found by winnowing line hashes.

A gram is the shortest run of lines with ``noise_words`` words; a window is the
shortest run with ``guarantee_words``.  Every window keeps its smallest gram hash
as a fingerprint, so two documents that share a run of ``guarantee_words`` words
share a fingerprint in it.  Each later occurrence of a fingerprint is lined up
with the first one and the match is extended line by line both ways; the whole
repeated run goes.  The first document with a gram may hold only a part of a
passage, so the windows are fingerprints too: those that start or end at a line
cover every line of a repeated passage.  Because only the first occurrence serves
as a partner, work grows with the number of copies, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import row_ref, stored
from trialkit.sources.tables import read_table

NOISE_WORDS = 25
GUARANTEE_WORDS = 50

PICKS = "array<struct<gram: long, line: int>>"


def winnow(text: str | None, noise_words: int, guarantee_words: int) -> tuple[np.ndarray, list[dict]]:
    """Hashes of the lines of ``text`` and its fingerprints (hash, line number): the grams that windows keep, and the windows."""
    lines = [b" ".join(line.split()) for line in (text or "").encode("utf-8", "replace").split(b"\n")]
    hashes = np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64).view(np.int64)
    words = np.array([line.count(b" ") + 1 if line else 0 for line in lines])
    before = np.cumsum(words) - words
    starts = np.flatnonzero(words)
    ends = np.searchsorted(before + words, before[starts] + noise_words)
    starts = starts[ends < len(lines)]
    raw = hashes.tobytes()
    grams = [xxhash.xxh64_intdigest(raw[8 * a : 8 * b + 8]) for a, b in zip(starts.tolist(), ends.tolist())]
    window_ends = np.searchsorted(before + words, before[starts] + guarantee_words)
    last = np.searchsorted(ends[: len(starts)], window_ends, "right")
    picked = {
        min(range(i, stop), key=lambda j: (grams[j], j))
        for i, (stop, end) in enumerate(zip(last.tolist(), window_ends.tolist()))
        if end < len(lines)
    }
    prints = {(int(starts[i]), grams[i]) for i in picked}
    # The shortest windows from each line on, and up to each line.
    worded = np.flatnonzero(words)
    ends_at = np.searchsorted(before + words, before[worded] + guarantee_words)
    up_to = worded[(before + words)[worded] >= guarantee_words]
    starts_at = np.searchsorted(before, (before + words)[up_to] - guarantee_words, "right") - 1
    windows = {*zip(worded.tolist(), ends_at.tolist()), *zip(starts_at.tolist(), up_to.tolist())}
    prints |= {(a, xxhash.xxh64_intdigest(raw[8 * a : 8 * b + 8])) for a, b in windows if b < len(lines)}
    return hashes, [{"gram": code - (1 << 63), "line": line} for line, code in sorted(prints)]


def extend(lines: np.ndarray, other: np.ndarray, pairs: list[dict]) -> list[dict]:
    """Runs of ``lines`` equal to ``other`` around the matching line numbers in ``pairs``."""
    runs, reached = [], {}
    for pair in sorted(pairs, key=lambda p: p["line"]):
        at, shift = pair["line"], pair["line"] - pair["at"]
        if at < reached.get(shift, 0):
            continue
        low, high = max(0, shift), min(len(lines), len(other) + shift)
        same = lines[low:high] == other[low - shift : high - shift]
        breaks = np.flatnonzero(~same) + low
        k = np.searchsorted(breaks, at)
        start = int(breaks[k - 1]) + 1 if k else low
        end = int(breaks[k]) if k < len(breaks) else high
        reached[shift] = end
        runs.append({"start": start, "end": end})
    return runs


def repeated_runs(docs: DataFrame, noise_words: int = NOISE_WORDS, guarantee_words: int = GUARANTEE_WORDS) -> DataFrame:
    """``ref`` and ``runs`` (start, end line numbers) of every document with passages an earlier one holds.

    Documents are ordered by doc_id (nulls first), then by a hash of the text.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t.as_py(), noise_words, guarantee_words) for t in batch.column(1)]
            lines = pa.array([f[0] for f in found], pa.list_(pa.int64()))
            picks = pa.array([f[1] for f in found], pa.list_(pa.struct([("gram", pa.int64()), ("line", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lines, picks], ["ref", "lines", "picks"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            a, b, pairs = batch.column(1), batch.column(2), batch.column(3)
            runs = [extend(x.values.to_numpy(), y.values.to_numpy(), p.as_py()) for x, y, p in zip(a, b, pairs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind)], ["ref", "runs"])

    refs = docs.select(row_ref().alias("ref"), "text")
    ref_type = refs.schema["ref"].dataType.simpleString()
    sketches = stored(refs.mapInArrow(sketch, f"ref {ref_type}, lines array<long>, picks {PICKS}"))
    places = sketches.select("ref", F.explode("picks").alias("pick")).select("ref", "pick.*")
    here = F.struct("ref", "line")
    firsts = stored(
        places.groupBy("gram").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last").drop("last")
    )
    later = places.join(firsts, "gram").where(here != F.col("first"))
    pairs = stored(
        later.groupBy("ref", F.col("first.ref").alias("partner")).agg(
            F.collect_set(F.struct("line", F.col("first.line").alias("at"))).alias("pairs")
        )
    )
    lines = sketches.select("ref", "lines").dropDuplicates(["ref"])
    partners = lines.select(F.col("ref").alias("partner"), F.col("lines").alias("other"))
    lined_up = pairs.join(stored(partners), "partner").join(lines, "ref").select("ref", "lines", "other", "pairs")
    return (
        lined_up.mapInArrow(matched, f"ref {ref_type}, runs array<struct<start: int, end: int>>")
        .groupBy("ref")
        .agg(F.flatten(F.collect_set("runs")).alias("runs"))
    )


def remove_repeated_lines(
    docs: DataFrame, noise_words: int = NOISE_WORDS, guarantee_words: int = GUARANTEE_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and how many lines that took.

    Returns ``doc`` (the row, text shortened), ``n_lines`` and ``n_removed``.
    Every run of ``guarantee_words`` words that occurs earlier, in another document
    or the same one, loses lines until none is left; runs under ``noise_words``
    words stay.  White space between words does not matter.  Null and empty texts
    stay as they are; rows equal in doc_id and text are one document and get the
    same result; an empty table gives no rows.
    """
    rows = docs.select(row_ref().alias("ref"), F.struct(*docs.columns).alias("doc"))
    joined = rows.join(repeated_runs(docs, noise_words, guarantee_words), "ref", "left")
    lines = F.split("doc.text", "\n")
    joined = joined.withColumn(
        "kept",
        F.when(
            F.col("runs").isNotNull(),
            F.filter(lines, lambda _, i: ~F.exists("runs", lambda run: (i >= run["start"]) & (i < run["end"]))),
        ),
    )
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join("kept", "\n"))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return joined.select(
        F.struct(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]).alias("doc"),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("runs").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_removed"),
    )


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and the lines removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc.*", "n_lines", "n_removed")
