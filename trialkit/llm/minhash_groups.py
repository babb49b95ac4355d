"""Near-duplicate groups: documents whose sets of word shingles have a high Jaccard similarity.

Each set is signed with 24 minwise values of 16 bits.  Two signatures that
differ in at most 11 values have, among six chunks of four values, one chunk
with at most one error.  Every chunk is therefore looked up four times, each
time leaving out another of its values, and no pair within that distance is
missed.  A pair at the similarity limit differs in 3.6 values on average; fewer
than one in 500,000 such pairs meets on no key.

Documents that meet are confirmed on their full sets.  A group of copies is not
expanded into all its pairs: members are compared with the group's most typical
member first, and only those that a link has not joined yet are compared with the
rest.  A parity bitmap of each set, whose differing bits can't outnumber the
differing shingles, rules out most pairs before any set is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import row_ref, stored
from trialkit.operators.components import connected_components
from trialkit.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
CHUNKS, CHUNK_VALUES, VALUE_BITS = 6, 4, 16
BITMAP_WORDS = 16
SEED = 42
# Shingles signed together, and words whose hashes a task remembers.
SHINGLES_AT_ONCE = 1 << 19
WORDS_KEPT = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.random.default_rng(SEED).integers(1, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, SEED)
        return value


def shingle_set(text: bytes | None, word_hashes: dict[bytes, int], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words
    is one shingle; a text without words has none.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _signed(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each non-empty set: a hash of the whole, its signature chunks and its parity bitmap."""
    sizes = np.array([len(s) for s in sets])
    starts, shingles = np.r_[0, np.cumsum(sizes)[:-1]], np.concatenate(sets)
    whole = np.add.reduceat((shingles ^ (shingles >> np.uint64(31))) * _MIX, starts)
    whole = (whole ^ np.bitwise_xor.reduceat(shingles, starts)) * _MIX + sizes.astype(np.uint64)
    chunks = np.zeros((len(sets), CHUNKS), np.uint64)
    for i, odd in enumerate(_ODD):
        mixed = shingles * odd
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed, starts) & np.uint64((1 << VALUE_BITS) - 1)
        chunks[:, i // CHUNK_VALUES] |= least << np.uint64(VALUE_BITS * (i % CHUNK_VALUES))
    bits = 64 * BITMAP_WORDS
    places = (shingles * _MIX >> np.uint64(32)).astype(np.int64) % bits + np.repeat(np.arange(len(sets)) * bits, sizes)
    parity = (np.bincount(places, minlength=len(sets) * bits) & 1).astype(np.uint8)
    bitmaps = np.packbits(parity, bitorder="little").view("<i8").reshape(len(sets), BITMAP_WORDS)
    return whole.view(np.int64), chunks.view(np.int64), bitmaps


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def _sign(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "hash", "n_shingles", "node", "chunks", "bitmap"]

    def sign(batches):
        word_hashes = _WordHashes()
        for batch in batches:
            texts, start, held, sets = batch.column(2).cast(pa.binary()), 0, 0, []
            for at in range(len(texts)):
                sets.append(shingle_set(texts[at].as_py(), word_hashes, shingle_words))
                held += len(sets[-1])
                if held < SHINGLES_AT_ONCE and at + 1 < len(texts):
                    continue
                sizes = np.array([len(s) for s in sets])
                # Sets without shingles get one that is never looked at.
                whole, chunks, bitmaps = _signed([s if len(s) else np.zeros(1, np.uint64) for s in sets])
                ids = [batch.column(c).slice(start, len(sets)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(sizes), pa.array(whole), _lists(chunks), _lists(bitmaps)], names)
                start, held, sets = at + 1, 0, []

    return sign


def _read_sets(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches):
        word_hashes = _WordHashes()
        for batch in batches:
            for node, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                shingles = shingle_set(text.as_py(), word_hashes, shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([node.as_py()]), _lists(shingles[None, :])], ["node", "shingles"])

    return read


def _may_be_similar(a: str, b: str, min_percent: int) -> Column:
    """Whether the bitmaps leave it possible that two sets reach the similarity."""
    differing = sum((F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return differing * (100 + min_percent) <= sizes * (100 - min_percent)


def _meetings(sets: DataFrame) -> DataFrame:
    """Rows (key, node, hub) of the sets that meet others on a key; ``hub`` is the most typical of them.

    That is the one whose chunks and pieces of bitmap are the most frequent: copies
    made from one text differ from each other in more places than from that text.
    """
    masks = [~(((1 << VALUE_BITS) - 1) << (VALUE_BITS * i)) for i in range(CHUNK_VALUES)]
    masks = [(m + (1 << 63)) % (1 << 64) - (1 << 63) for m in masks]
    chunks = sets.select("node", F.posexplode("chunks").alias("chunk", "value"))
    left_out = [F.struct(F.lit(i).alias("i"), F.col("value").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(masks)]
    keyed = chunks.select("node", "chunk", F.explode(F.array(*left_out)).alias("part"))
    keyed = keyed.select("node", F.xxhash64("chunk", "part.i", "part.rest").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    met = stored(keyed.join(shared, "key"))
    marks = sets.join(met.select("node").distinct(), "node").select("node", F.posexplode(F.concat("chunks", "bitmap")).alias("place", "mark"))
    frequent = marks.groupBy("place", "mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    typical = marks.join(frequent, ["place", "mark"]).groupBy("node").agg(F.sum("n").alias("weight"))
    met = met.join(typical, "node", "left")
    hubs = met.groupBy("key").agg(F.max(F.struct(F.coalesce("weight", F.lit(0)).alias("weight"), "node")).alias("hub"))
    return met.select("key", "node").join(hubs.select("key", F.col("hub.node").alias("hub")), "key")


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """The pairs (src, dst) whose full sets reach the similarity."""
    pairs = stored(pairs)
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    wanted = sets.join(nodes, "node").select("node", "ref")
    texts = docs.select(row_ref().alias("ref"), "text").join(wanted, "ref").dropDuplicates(["node"]).select("node", "text")
    full = stored(texts.mapInArrow(_read_sets(shingle_words), "node long, shingles array<long>"))
    both = pairs.join(full.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
    both = both.join(full.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst")
    shared = F.size(F.array_intersect("a", "b"))
    sizes = both.select("src", "dst", shared.alias("shared"), (F.size("a") + F.size("b")).alias("sizes"))
    return stored(sizes.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * min_percent).select("src", "dst"))


def similar_sets(sets: DataFrame, docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Links (src, dst) that connect the similar ones among distinct ``sets``; pairs that a chain covers may be missing."""
    met = stored(_meetings(sets))
    marks = sets.select("node", "n_shingles", "bitmap")
    hub_pairs = met.where("node <> hub").select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()
    near_hub = (
        hub_pairs.join(marks.alias("a"), F.col("src") == F.col("a.node"))
        .join(marks.alias("b"), F.col("dst") == F.col("b.node"))
        .where(_may_be_similar("a", "b", min_percent))
        .select("src", "dst")
    )
    links = _confirmed(near_hub, sets, docs, min_percent, shingle_words)

    parts = connected_components(links)
    labelled = met.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    labelled = stored(labelled.join(marks, "node"))
    per_part = labelled.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    split = per_part.groupBy("key").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    split = split.where("parts > 1").select("key", "main")
    apart = labelled.join(split, "key").where("part <> main")
    rest = (
        apart.alias("a")
        .join(labelled.alias("b"), "key")
        .where((F.col("a.part") != F.col("b.part")) & _may_be_similar("a", "b", min_percent))
        .select(F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst"))
        .distinct()
    )
    return links.unionByName(_confirmed(rest, sets, docs, min_percent, shingle_words))


def similar_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ref, n_shingles, component_id.

    Two documents are linked if their shingle sets share at least ``min_percent`` of
    their union.  ``component_id`` is the smallest doc_id that links reach, itself
    included.  Null and empty texts have no shingles and are linked with nothing.  Rows
    without an id are grouped too; component_id is null if no member has one.  An empty
    table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(
        docs.select(row_ref().alias("ref"), "text")
        .select("ref.id", "ref.hash", "text")
        .mapInArrow(_sign(shingle_words), f"id {dict(docs.dtypes)['doc_id']}, hash long, n_shingles long, node long, chunks array<long>, bitmap array<long>")
        .select(F.struct("id", "hash").alias("ref"), "n_shingles", "node", "chunks", "bitmap")
    )
    rest = [F.any_value(c).alias(c) for c in ("n_shingles", "chunks", "bitmap")]
    sets = stored(signed.where("n_shingles > 0").groupBy("node").agg(F.min("ref").alias("ref"), F.min("ref.id").alias("least_id"), *rest))
    parts = connected_components(similar_sets(sets, docs, min_percent, shingle_words))
    labels = sets.select("node", "least_id").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    first = labels.groupBy("part").agg(F.min("least_id").alias("component_id"))
    named = labels.join(first, "part").select("node", "component_id")
    found = signed.where("n_shingles > 0").join(named, "node").select("ref", "n_shingles", "component_id")
    return found.unionByName(signed.where("n_shingles = 0").select("ref", "n_shingles", F.col("ref.id").alias("component_id")))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of shingles, the smallest doc_id of its group, and whether it is that one."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    doc_id = F.col("ref.id")
    return found.select(doc_id.alias("doc_id"), "n_shingles", "component_id", doc_id.eqNullSafe(F.col("component_id")).alias("kept"))
