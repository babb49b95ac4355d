"""Periodic runs: stretches of text that repeat one passage three times or more in a row.

Every eight words of such a run stand elsewhere in the document too, so first only
stretches where that holds are looked at.  They are compressed to a grammar by
Re-Pair: pairs of symbols that repeat become one symbol, the frequent ones first.
A run lies across the boundary between the two halves of some symbol, so runs are
searched around the boundary of every symbol once, wherever the symbol first stands,
and then taken over to all its other places.  Parts of one run found in smaller
symbols end up inside the whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
# Words of the documents that share one grammar; a longer document has its own.
WORDS_AT_ONCE = 1 << 19
# What follows holds for runs of MIN_WORDS words and MIN_REPEATS repeats: each window of
# so many words occurs twice, and one side of any boundary repeats so many words.
_WINDOW, _ANCHOR_STEPS = 8, 2
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _spans(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _suspects(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _ODD
    mixed ^= mixed >> np.uint64(29)
    width = 1
    while width < _WINDOW:
        mixed = mixed * (_ODD + np.uint64(2 * width)) + np.roll(mixed, -width)
        width *= 2
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD + document.astype(np.uint64) * (_ODD >> np.uint64(1))
    ordered = np.sort(mixed)
    again = np.isin(mixed, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
    again &= document == np.r_[document, np.full(_WINDOW, -1)][_WINDOW - 1 :][: len(document)]
    edges = np.flatnonzero(np.diff(np.r_[False, again, False]))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts > MIN_WORDS - _WINDOW
    return starts[long], np.minimum(ends[long] + _WINDOW - 1, len(words))


def _grammar(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Rows (symbol, start, middle, end): every place of every symbol that stands for two smaller ones.

    Each round replaces all pairs that are more frequent than the pairs they overlap.
    When no pair repeats any more, neighbours are joined until each part is one symbol.
    """
    symbols, starts, ends = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    fresh, places, repeats = int(words.max(initial=0)) + 1, [], True
    while len(symbols) > 1:
        same_part = part[1:] == part[:-1]
        if repeats:
            pairs, which, found = np.unique(symbols[:-1] * fresh + symbols[1:], return_inverse=True, return_counts=True)
            order = np.lexsort((pairs.astype(np.uint64) * _ODD, found))
            rank = np.empty(len(pairs), np.int64)
            rank[order] = np.arange(1, len(pairs) + 1)
            weight = np.where(same_part & (found[which] > 1), rank[which], 0)
            # Equal neighbours are one symbol many times over: every other pair of them.
            first = np.flatnonzero(np.diff(weight, prepend=-1))
            stretch = np.diff(np.r_[first, len(weight)])
            level = weight[first]
            peak = (level > 0) & (level > np.r_[0, level[:-1]]) & (level > np.r_[level[1:], 0])
            chosen = np.flatnonzero(np.repeat(peak, stretch) & (_spans(stretch) % 2 == 0))
            repeats = len(chosen) > 0
            if not repeats:
                continue
            made = fresh + which[chosen]
            fresh += len(pairs)
        else:
            first = np.flatnonzero(np.r_[True, ~same_part])
            chosen = np.flatnonzero(same_part & (_spans(np.diff(np.r_[first, len(part)]))[:-1] % 2 == 0))
            if not len(chosen):
                break
            made = fresh + np.arange(len(chosen))
            fresh += len(chosen)
        places.append(np.stack([made, starts[chosen], ends[chosen], ends[chosen + 1]], 1))
        symbols, ends = symbols.copy(), ends.copy()
        symbols[chosen], ends[chosen] = made, ends[chosen + 1]
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, starts, ends, part = symbols[left], starts[left], ends[left], part[left]
    return np.concatenate(places) if places else np.zeros((0, 4), np.int64)


class _Matches:
    """Lengths of equal stretches, from names that are equal exactly for equal stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.names = [words]
        while 2 ** len(self.names) <= longest:
            last = self.names[-1]
            self.names.append(np.unique(last * (int(last.max()) + 1) + np.roll(last, -(1 << len(self.names) - 1)), return_inverse=True)[1])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            x, y = a + size, b + size
            size += (self.names[k].take(x, mode="clip") == self.names[k].take(y, mode="clip")) * (y < len(self.names[0])) << k
        return size

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Of what ends just before a and b; a comes first."""
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            x, y = a - size - (1 << k), b - size - (1 << k)
            size += (self.names[k].take(x, mode="clip") == self.names[k].take(y, mode="clip")) * (x >= 0) << k
        return size


def _across(start: np.ndarray, middle: np.ndarray, end: np.ndarray, matches: _Matches) -> np.ndarray:
    """Rows (symbol's index, start, end, period) of the runs across ``middle`` inside each [start, end)."""
    names, size = matches.names[_ANCHOR_STEPS], len(matches.names[0])
    by_name = np.sort(names * size + np.arange(size))
    most = (end - start) // MIN_REPEATS
    found = []
    for at, low, high in (
        (middle, middle + 1, middle + most),
        (middle - 4, middle - 4 - most, middle - 5),
    ):
        ok = np.flatnonzero((at >= start) & (at < end))
        keys = names[at[ok]] * size
        a = np.searchsorted(by_name, keys + np.maximum(low, start)[ok])
        b = np.searchsorted(by_name, keys + np.minimum(high, end - 1)[ok], "right")
        counts = np.maximum(b - a, 0)
        which = np.repeat(ok, counts)
        other = by_name[np.repeat(a, counts) + _spans(counts)] % size
        period = np.abs(other - at[which])
        anchor = np.minimum(other, at[which])
        low_end = np.maximum(anchor - matches.behind(anchor, anchor + period), start[which])
        high_end = np.minimum(anchor + matches.ahead(anchor, anchor + period) + period, end[which])
        found.append(np.stack([which, low_end, high_end, period], 1))
    runs = np.concatenate(found)
    length = runs[:, 2] - runs[:, 1]
    runs = runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 3])]
    # The same stretch also repeats after two periods, three, ...: the smallest counts.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(1)][: len(runs)]]


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Rows (start, end, period), sorted, of all runs among word ids; ``document`` numbers the text of each word."""
    none = np.zeros((0, 3), np.int64)
    if not len(words):
        return none
    low, high = _suspects(words, document)
    if not len(low):
        return none
    sizes = high - low
    # Stretches one after the other, each followed by a word of its own.
    at = np.repeat(low, sizes + 1) + _spans(sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    text = words.take(at, mode="clip")
    text[ends] = int(words.max()) + 1 + np.arange(len(ends))
    text = np.unique(text, return_inverse=True)[1]
    places = _grammar(text, np.repeat(np.arange(len(low)), sizes + 1))
    places = places[places[:, 3] - places[:, 1] >= MIN_WORDS]
    places = places[np.argsort(places[:, 0], kind="stable")]
    symbols, first, copies = np.unique(places[:, 0], return_index=True, return_counts=True)
    if not len(symbols):
        return none
    runs = _across(*places[first, 1:].T, _Matches(text, max(int(sizes.max()), 4)))
    owner, repeats = runs[:, 0], copies[runs[:, 0]]
    place = np.repeat(first[owner], repeats) + _spans(repeats)
    moved = np.repeat(runs[:, 1:], repeats, axis=0)
    moved[:, :2] += (places[place, 1] - np.repeat(places[first[owner], 1], repeats))[:, None]
    # Whole runs before their parts: a part ends no later than something of its period before it.
    moved = moved[np.lexsort((-moved[:, 1], moved[:, 0], moved[:, 2]))]
    reach = np.maximum.accumulate(moved[:, 1] + moved[:, 2] * (len(text) + 1))
    whole = moved[np.r_[True, reach[1:] > reach[:-1]][: len(moved)]]
    shift = at[whole[:, 0]] - whole[:, 0]
    whole[:, :2] += shift[:, None]
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(ids, texts):
        seen: dict[bytes, int] = {}
        sizes = np.array([len(t) for t in texts])
        words = np.fromiter((seen.setdefault(w, len(seen)) for t in texts for w in t), np.int64, sizes.sum())
        runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
        starts = np.cumsum(sizes) - sizes
        per_text = np.searchsorted(runs[:, 0], np.r_[starts, len(words)])
        kept = []
        for text, start, a, b in zip(texts, starts.tolist(), per_text[:-1].tolist(), per_text[1:].tolist()):
            if a < b:
                left = np.ones(len(text), bool)
                for low, high, period in (runs[a:b] - [start, start, 0]).tolist():
                    left[low + period : high] = False
                text = [text[i] for i in np.flatnonzero(left).tolist()]
            kept.append(b" ".join(text).decode())
        columns = [runs[:, 0] - np.repeat(starts, np.diff(per_text)), runs[:, 1] - runs[:, 0], runs[:, 2]]
        listed = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS.value_type)))
        return pa.RecordBatch.from_arrays([ids, listed, pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    for batch in batches:
        start, held, texts, column = 0, 0, [], batch.column(1).cast(pa.binary())
        for at in range(len(column)):
            texts.append((column[at].as_py() or b"").split())
            held += len(texts[-1])
            if held >= WORDS_AT_ONCE or at + 1 == len(column):
                yield searched(batch.column(0).slice(start, len(texts)), texts)
                start, held, texts = at + 1, 0, []


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs, collapsed.

    ``runs`` lists the start, length and period, in words, of every stretch that repeats
    its smallest period at least three times over at least 24 words and can't be extended,
    by start and period.  ``collapsed`` is the text with only the first repeat of each run, its
    words joined by single spaces.  Words end at ASCII white space.  Null and empty texts
    have no runs and collapse to an empty text; other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(_search, f"doc_id {kind}, runs {runs}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Repeats are compared exactly: a/b > c/d as a*d > c*b; the earlier run, and then the shorter period, wins ties.
    better = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    most = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.concat_ws("", lines).alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
