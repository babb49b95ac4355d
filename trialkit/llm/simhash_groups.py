"""Near-duplicate groups: documents whose SimHash fingerprints differ in a few bits.

Two fingerprints within ``max_bits`` of each other have a point midway between
them.  Each fingerprint therefore emits every variant within half the distance;
fingerprints that meet on a variant are compared.  Over all 64 bits that ball
holds 2,081 variants for four bits, so it is taken over each half of the
fingerprint first: one half of a close pair differs in at most half of the
bits, and the ball over 32 bits with half of that radius holds 33.  Only
fingerprints in groups too crowded to compare member by member go through the
ball over all 64 bits, where every two that meet are close by construction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import row_ref, stored
from trialkit.operators.components import connected_components
from trialkit.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Members of one variant's group that are compared with each other.
GROUP_LIMIT = 1000
HASHES_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash (as a signed integer) of the word shingles of ``text``; zero without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it is
    set in over half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def ball(bits: int, radius: int) -> Column:
    """Constant array of masks (signed 64-bit) that flip at most ``radius`` of the lowest ``bits`` bits."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    signed = [str(m - (1 << 64) if m >> 63 else m) for m in masks]
    return F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _link_group(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest index each member reaches over pairs at most ``max_bits`` apart."""
    near = _bits_apart(prints[:, None], prints[None, :]) <= max_bits
    labels = np.arange(len(prints))
    while True:
        lower = np.where(near, labels[None, :], len(prints)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def link_sorted(batches: Iterator[pa.RecordBatch], max_bits: int, group_limit: int) -> Iterator[pa.RecordBatch]:
    """Links (src, dst) from rows (variant, print) sorted by variant.

    Each connected part of a group gives one link a member, never all pairs.
    Members of groups above ``group_limit`` are returned linked to themselves.
    Memory holds one batch and at most ``group_limit`` rows of an unfinished group.
    """
    none = np.zeros(0, np.int64)
    held = (none, none)
    crowded = None

    def links(src, dst):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [none])) for x in (src, dst)], ["src", "dst"])

    def grouped(keys, prints):
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else none
        sizes = np.diff(np.r_[starts, len(keys)])
        two = starts[sizes == 2]
        two = two[_bits_apart(prints[two], prints[two + 1]) <= max_bits]
        src, dst = [prints[two + 1]], [prints[two]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            members = prints[start : start + size]
            heads = members[_link_group(members, max_bits)] if size <= group_limit else members
            far = (heads != members) | (size > group_limit)
            src.append(members[far])
            dst.append(heads[far])
        return links(src, dst)

    for batch in batches:
        keys, prints = (np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns))
        if not len(keys):
            continue
        done = np.searchsorted(keys, crowded, "right") if crowded is not None else 0
        if done:
            yield links([prints[:done]], [prints[:done]])
            keys, prints = keys[done:], prints[done:]
            if not len(keys):
                held = (none, none)
                continue
        last = np.searchsorted(keys, keys[-1])
        held = (keys[last:], prints[last:])
        if len(held[0]) > group_limit:
            crowded = keys[-1]
            yield links([held[1]], [held[1]])
            held = (none, none)
        yield grouped(keys[:last], prints[:last])
    yield grouped(*held)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints ``print`` at most ``max_bits`` apart.

    Fingerprints are connected through the links exactly if a chain of close
    pairs connects them; pairs that a chain already covers may be missing.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: variants lie midway between two fingerprints")
    half = F.lit(0xFFFFFFFF)
    flips = prints.select("print", F.explode(ball(32, (max_bits // 2 + 1) // 2)).alias("mask"))
    low, high = F.col("print").bitwiseAND(half), F.shiftrightunsigned("print", 32)
    variants = flips.select(
        F.explode(F.array(low.bitwiseXOR(F.col("mask")), high.bitwiseXOR(F.col("mask")) + half + 1)).alias("variant"), "print"
    )
    links = stored(
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(lambda batches: link_sorted(batches, max_bits, group_limit), "src long, dst long")
        .distinct()
    )
    crowded = links.where("src = dst").select(F.col("src").alias("print")).distinct()
    met = crowded.select("print", F.explode(ball(64, max_bits // 2)).alias("mask")).select(
        F.col("print").bitwiseXOR(F.col("mask")).alias("variant"), "print"
    )
    heads = met.groupBy("variant").agg(F.min("print").alias("dst"), F.count(F.lit(1)).alias("members"))
    starred = met.join(heads.where("members > 1").drop("members"), "variant").select(F.col("print").alias("src"), "dst")
    return links.unionByName(starred).where("src <> dst").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ref, doc_id, print, group, first.

    ``group`` is a fingerprint that stands for the group, ``component_id`` its smallest
    doc_id (null if no member has one) and ``first`` the identity of the member to keep.
    Null and empty texts share fingerprint zero; rows without an id are grouped too; an
    empty table gives no rows; other columns are ignored.
    """
    prints = stored(docs.select(row_ref().alias("ref"), simhash(F.col("text"), shingle_words).alias("print")))
    order = F.struct(F.col("ref.id").isNull(), "ref.id", "ref.hash")
    distinct = stored(prints.groupBy("print").agg(F.min("ref.id").alias("least_id"), F.min(order).alias("head")))
    parts = connected_components(close_pairs(distinct.select("print"), max_bits, group_limit))
    labels = distinct.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "group", F.coalesce("component", "print")
    )
    groups = labels.groupBy("group").agg(F.min("least_id").alias("component_id"), F.min("head").alias("head"))
    named = stored(labels.select("print", "group").join(groups, "group"))
    return prints.join(named, "print").select(
        "ref", "print", "group", "component_id", F.struct(F.col("head.id"), F.col("head.hash")).alias("first")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays, once.

    All columns of ``docs`` are returned unchanged.
    """
    firsts = near_duplicate_groups(docs, shingle_words, max_bits).where("ref = first").select("ref").distinct()
    rows = docs.select(row_ref().alias("ref"), F.struct(*docs.columns).alias("doc"))
    return rows.join(firsts, "ref", "left_semi").dropDuplicates(["ref"]).select("doc.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest doc_id of its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.col("ref.id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
