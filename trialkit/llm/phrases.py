"""Collocations: phrases whose words stand together far more often than their parts suggest.

The words of each language are indexed in shards.  A shard stores the Burrows-Wheeler
transform of its word ids, with rows sorted by the words they begin with, up to the
longest phrase.  Every phrase is then an interval of rows.  Adding a word on its right
splits the interval in place; adding one on its left moves it to the rows that the
transform maps it to.  So one pass over a shard counts all its phrases of one length.

Counts are summed over the shards length by length.  A phrase is only counted if it can be
frequent: the phrases without its last and without its first word must be.  Shards learn
that from a bitmap of fixed size, which may let rare phrases through but stops no frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.llm.storage import stored
from trialkit.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
# Words of a shard; a longer document makes a longer shard.
SHARD_WORDS = 1 << 18
# Phrases of several shards that a task adds up before the shuffle.
ADDED_AT_ONCE = 1 << 21
# Rows of a batch that a task hands back to Spark, which holds each batch whole.
ROWS_SENT = 1 << 16
BITMAP_BITS = 1 << 26
OWNER_PLACES = 1 << 21

_BREAK = b"\xff"  # stands in no UTF-8 text
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else _BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)
)
_INDEX = "shard long, lang string, n_words long, transform binary, hashes binary, vocabulary array<binary>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Shard:
    """Words of one language, as ids by first appearance; id 0 separates phrases."""

    def __init__(self) -> None:
        self.ids, self.texts, self.size = {_BREAK: 0}, [np.zeros(1, np.int64)], 0

    def add(self, text: bytes) -> None:
        words = text.translate(_FOLD).replace(_BREAK, b" \xff ").split()
        words.append(_BREAK)
        ids = self.ids
        self.texts.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
        self.size += len(words)

    def row(self, lang: str, max_words: int) -> tuple:
        words = np.concatenate(self.texts)
        rank, width = words, 1
        while width < max_words:
            step = min(width, max_words - width)
            rank = np.unique(rank * len(words) + np.roll(rank, -step), return_inverse=True)[1]
            width += step
        transform = words[np.argsort(rank, kind="stable") - 1].astype(np.int32)
        seed = crc32(lang.encode())
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.ids), np.uint64, len(self.ids))
        return lang, int(np.count_nonzero(words)), transform.tobytes(), hashes.tobytes(), list(self.ids)


def _build(max_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("transform", pa.binary()), ("hashes", pa.binary()), ("vocabulary", pa.list_(pa.binary()))])

    def build(batches):
        shards: dict[str, _Shard] = {}
        numbers = count(TaskContext.get().partitionId() << 32)

        def full(lang):
            row = next(numbers), *shards.pop(lang).row(lang, max_words)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                shard = shards.setdefault(lang, _Shard())
                shard.add(text.as_py() or b"")
                if shard.size >= SHARD_WORDS:
                    yield full(lang)
        for lang in list(shards):
            yield full(lang)

    return build


def phrase_index(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Shards (shard, lang, n_words, transform, hashes, vocabulary) over whole texts.

    A-Z are lower-cased; words end at spaces and tabs, and phrases also at line ends and
    ``.,;:!?``.  A null lang counts as ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return stored(texts.mapInArrow(_build(max_words), _INDEX), large_rows=True, page_rows=1)


class _Rows:
    """The sorted rows of a shard: for each, the key of the phrase of any length that it begins with."""

    def __init__(self, transform: bytes, hashes: bytes) -> None:
        last, hashes = np.frombuffer(transform, np.int32), np.frombuffer(hashes, np.uint64)
        self.first = np.repeat(np.arange(len(hashes)), np.bincount(last, minlength=len(hashes)))
        # The row that begins one word later: the n-th row with a first word is the n-th that the word precedes.
        self.next = np.argsort(last, kind="stable")
        self.words = hashes[self.first]
        self.keys, self.inside = [self.words], [self.first > 0]

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys by row, and whether the phrase ends before the next break."""
        while len(self.keys) < n:
            longer = (self.keys[-1][self.next] ^ (self.words >> np.uint64(7))) * _ODD + self.words
            self.keys.append(longer ^ (longer >> np.uint64(32)))
            self.inside.append(self.inside[0] & self.inside[-1][self.next])
        return self.keys[n - 1], self.inside[n - 1]

    def phrases(self, n: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First row and size of the interval of every phrase of ``n`` words that may be frequent."""
        keys, inside = self.of_length(n)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        keep = inside[starts]
        if n > 1:
            shorter = self.of_length(n - 1)[0]
            keep &= _held(frequent, shorter[starts]) & _held(frequent, shorter[self.next[starts]])
        return starts[keep], sizes[keep]


def _held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(BITMAP_BITS - 1)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count(n: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def added_up(parts, last):
        keys, found = (np.concatenate(column) for column in zip(*parts))
        parts.clear()
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sums = keys[starts], np.add.reduceat(found[order], starts), np.full(len(starts), last)
        return pa.table([pa.array(column) for column in sums], ["key", "found", "shard"]).to_batches(ROWS_SENT)

    def phrases_of(transform, hashes):
        rows = _Rows(transform.as_py(), hashes.as_py())
        starts, sizes = rows.phrases(n, frequent and frequent.value)
        return rows.of_length(n)[0][starts].view(np.int64), sizes

    def counted(batches):
        # The last shard added up stands for all of them: one value for many rows takes little room in the shuffle.
        parts, size, last = [], 0, -1
        for batch in batches:
            for shard, *row in zip(*batch.columns):
                parts.append(phrases_of(*row))
                last = max(last, shard.as_py())
                size += len(parts[-1][0])
                if size >= ADDED_AT_ONCE:
                    yield from added_up(parts, last)
                    size, last = 0, -1
        if size:
            yield from added_up(parts, last)

    return counted


def _spell(max_words: int, frequent, owners) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spelled(batches):
        for batch in batches:
            for shard, transform, hashes, lang, vocabulary in zip(*batch.columns):
                rows, lang, vocabulary = _Rows(transform.as_py(), hashes.as_py()), lang.as_py(), vocabulary.as_py()
                for n in range(2, max_words + 1):
                    starts, _ = rows.phrases(n, frequent.value)
                    keys = rows.of_length(n)[0]
                    place = (keys[starts] & np.uint64(OWNER_PLACES - 1)).astype(np.int64)
                    starts = starts[_held(frequent.value, keys[starts]) & (owners.value[place] >= shard.as_py())]
                    key, at, words, firsts, rests = keys[starts].view(np.int64), starts, [], [], []
                    for k in range(1, n + 1):
                        words.append([vocabulary[i] for i in rows.first[at].tolist()])
                        if k < n:
                            at = rows.next[at]
                            firsts.append(rows.of_length(k)[0][starts].view(np.int64))
                            rests.append(rows.of_length(n - k)[0][at].view(np.int64))
                    text = [b" ".join(w).decode() for w in zip(*words)]
                    offsets = pa.array(np.arange(len(key) + 1, dtype=np.int32) * (n - 1))
                    parts = [pa.ListArray.from_arrays(offsets, pa.array(np.stack(p, 1).reshape(-1))) for p in (firsts, rests)]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key), pa.array(text, pa.string()), *parts], ["lang", "key", "phrase", "firsts", "rests"])

    return spelled


def frequent_phrases(index: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts (key, found) of all phrases found ``min_count`` times or more, single words included, and
    the spelling (lang, key, phrase, firsts, rests) of those with several words.

    ``firsts[k]`` and ``rests[k]`` are the keys of the two parts when the phrase is cut after its first k + 1 words.
    """
    spark, shards = index.sparkSession, index.select("shard", "transform", "hashes")
    bitmap, shared, counts = np.zeros(BITMAP_BITS // 64, np.uint64), None, None
    # By place, a shard up to which some shard has the phrase: the shards up to there spell it.
    owners = np.full(OWNER_PLACES, -1)
    for n in range(1, max_words + 1):
        # The tasks have added up their shards, so Spark adds up only after the shuffle.
        found = shards.mapInArrow(_count(n, shared), "key long, found long, shard long").repartition("key")
        found = found.groupBy("key").agg(F.sum("found").alias("found"), F.min("shard").alias("shard"))
        found = stored(found.where(F.col("found") >= min_count), large_rows=True)
        counts = found.drop("shard") if counts is None else counts.unionByName(found.drop("shard"))
        place = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
        bits = found.select(F.shiftright(place, 6).alias("slot"), F.expr("shiftleft(1L, cast(key & 63L as int))").alias("bit"))
        filled = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas()
        bitmap[filled["slot"].to_numpy(np.int64)] |= filled["bits"].to_numpy(np.int64).view(np.uint64)
        shared = spark.sparkContext.broadcast(bitmap.copy())
        if n > 1:
            place = F.col("key").bitwiseAND(F.lit(OWNER_PLACES - 1)).alias("place")
            first = found.groupBy(place).agg(F.max("shard").alias("shard")).toPandas()
            places = first["place"].to_numpy(np.int64)
            owners[places] = np.maximum(owners[places], first["shard"].to_numpy(np.int64))
    spelled = index.select("shard", "transform", "hashes", "lang", "vocabulary").mapInArrow(_spell(max_words, shared, spark.sparkContext.broadcast(owners)), "lang string, key long, phrase string, firsts array<long>, rests array<long>")
    return counts, stored(spelled.dropDuplicates(["key"]), large_rows=True)


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Scored phrases (lang, phrase, a, l, r, n, score) of two to ``max_words`` words in ``docs`` (text, lang).

    ``a`` is how often the phrase occurs, ``n`` the number of words of its language, and ``l`` and ``r``
    how often its two parts occur at the cut with the lowest score, 1000 * a * n / (l * r) rounded down.
    Phrases that only occur inside one longer phrase are left out.  Tables without frequent
    phrases give no rows; other columns are ignored.
    """
    index = phrase_index(docs, max_words)
    counts, spelled = frequent_phrases(index, max_words, min_count)
    totals = index.groupBy("lang").agg(F.sum("n_words").alias("n"))
    phrases = stored(spelled.join(counts, "key").withColumnRenamed("found", "a"))
    longer = phrases.where(F.size("firsts") > 1).select(F.explode(F.array(F.element_at("firsts", -1), F.col("rests")[0])).alias("key"), "a")
    covered = longer.groupBy("key").agg(F.max("a").alias("longest"))
    free = phrases.join(covered, "key", "left").where("longest is null or longest < a")
    cuts = free.select("lang", "key", "phrase", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "part"))
    cuts = cuts.join(counts.select(F.col("key").alias("first"), F.col("found").alias("l")), F.col("part.firsts") == F.col("first"))
    cuts = cuts.join(counts.select(F.col("key").alias("rest"), F.col("found").alias("r")), F.col("part.rests") == F.col("rest"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.join(totals, "lang").withColumns({f"{c}_exact": v for c, v in exact.items()})
    scored = scored.withColumn("score", F.expr("(a_exact * n_exact * 1000) div (l_exact * r_exact)"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def top_collocations(docs: DataFrame, limit: int = TOP_PHRASES, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """The best ``limit`` collocations of each language with their ``rank``; ties go to the frequent, then by code point."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs, max_words, min_count).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in ``documents``."""
    return top_collocations(read_table(spark, tables_dir, "documents"))
