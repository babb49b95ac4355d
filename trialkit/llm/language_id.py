"""Language identification with interpolated Kneser-Ney character models.

All training texts are counted in Spark.  A model is a few sorted arrays of packed
character runs with their log-probabilities; a text gets the language whose model
needs the fewest nats a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialkit.llm.storage import stored
from trialkit.sources.tables import read_table

ORDER = 4
# Runs rarer than this share of a language's text are left to the shorter runs; it bounds a model at 2 million runs of each length.
RAREST_SHARE = 1 / 2_000_000
# Share of a language's training texts that may lie above its limit.
REJECTED_SHARE = 0.005
# No Unicode plane beyond this code point holds letters.
LAST_LETTER = 0x3FFFF
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Maps code points to lower-case letters in 16 bits, and all else to a space."""
    table = np.full(LAST_LETTER + 2, 32, np.uint64)
    for code in range(LAST_LETTER + 1):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low if low < 1 << 16 else low & 0xFFFF | 0x8000
    return table


def packed_runs(text: str | None) -> np.ndarray:
    """Every run of four characters of ``text``, letters in lower case and gaps as one space, as 64-bit integers."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[np.minimum(codes, LAST_LETTER + 1)]
    letters = codes != 32
    if not letters.any():
        return np.zeros(0, np.uint64)
    codes = codes[letters | np.r_[False, letters[:-1]]]
    padded = np.r_[np.full(ORDER - 1, 32, np.uint64), codes]
    runs = np.zeros(len(codes), np.uint64)
    for k in range(ORDER):
        runs = runs << np.uint64(16) | padded[k : k + len(codes)]
    return runs


class LanguageModel:
    """Interpolated Kneser-Ney estimates in sorted arrays of runs, one array for each length."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]]):
        """``levels``, single characters first: runs, their counts, the counts of all runs that begin like them, and the discount.

        Runs may be missing: what they and the discounts leave is shared out by the shorter runs.
        """
        self.keys, self.logs, self.contexts, self.weights = [], [], [], []
        for n, (keys, counts, totals, discount) in enumerate(levels, start=1):
            if not len(keys):
                break
            order = np.argsort(keys)
            keys, counts, totals = keys[order], counts[order].astype(np.float64), totals[order]
            contexts, starts, sizes = np.unique(keys >> np.uint64(16), return_index=True, return_counts=True)
            weights = (totals[starts] - np.add.reduceat(counts, starts) + discount * sizes) / totals[starts]
            lower = np.exp(self.log_probability(keys, n - 1))
            self.logs.append(np.log((counts - discount) / totals + np.repeat(weights, sizes) * lower))
            self.keys.append(keys)
            self.contexts.append(contexts)
            self.weights.append(np.log(weights))

    def log_probability(self, runs: np.ndarray, n: int | None = None) -> np.ndarray:
        """Log-probability of the last character of each run given the ``n`` - 1 before it, or as many as the model knows."""
        n = len(self.keys) if n is None else n
        if n == 0:
            return np.full(len(runs), -np.log(1 << 16))
        runs = runs & np.uint64((1 << 16 * n) - 1)
        at = np.minimum(np.searchsorted(self.keys[n - 1], runs), len(self.keys[n - 1]) - 1)
        logs = self.logs[n - 1][at].copy()
        rest = np.flatnonzero(self.keys[n - 1][at] != runs)
        if len(rest):
            above = runs[rest] >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[n - 1], above), len(self.contexts[n - 1]) - 1)
            back = np.where(self.contexts[n - 1][at] == above, self.weights[n - 1][at], 0.0)
            logs[rest] = back + self.log_probability(runs[rest], n - 1)
        return logs


class Scorer:
    """Mean negative log-probabilities of texts under several models, with a table of runs seen lately."""

    def __init__(self, models: list[LanguageModel], slots: int = 1 << 18):
        self.models = models
        self.seen = np.zeros(slots, np.uint64)
        self.known = np.zeros((slots, len(models)), np.float32)
        self.shift = np.uint64(64 - slots.bit_length() + 1)

    def logs(self, runs: np.ndarray) -> np.ndarray:
        slots = (runs * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        new = np.flatnonzero(self.seen[slots] != runs)
        out = self.known[slots]
        if len(new):
            distinct, back = np.unique(runs[new], return_inverse=True)
            values = np.stack([m.log_probability(distinct) for m in self.models], axis=1).astype(np.float32)
            out[new] = values[back]
            # One run a slot: the last one written there, with its own values.
            places = (distinct * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
            _, last = np.unique(places[::-1], return_index=True)
            last = len(places) - 1 - last
            self.seen[places[last]], self.known[places[last]] = distinct[last], values[last]
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character under each model, and the number of characters, for each text."""
        sums, sizes = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), np.int64)
        held, size = [], 0

        def flush():
            logs = self.logs(np.concatenate([runs for _, runs in held]))
            starts = np.cumsum([0, *[len(runs) for _, runs in held[:-1]]])
            np.add.at(sums, [i for i, _ in held], np.add.reduceat(logs, starts, axis=0, dtype=np.float64))
            held.clear()

        for i, text in enumerate(texts):
            runs = packed_runs(text)
            sizes[i] = len(runs)
            for at in range(0, len(runs), CHARS_AT_ONCE):
                held.append((i, runs[at : at + CHARS_AT_ONCE]))
                size += len(held[-1][1])
                if size >= CHARS_AT_ONCE:
                    flush()
                    size = 0
        if held:
            flush()
        return -sums / np.maximum(sizes, 1)[:, None], sizes


def count_runs(texts: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n``: how often each language's texts (text, lang) hold each run of characters."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                runs.setdefault(lang, []).append(packed_runs(text))
            for lang, parts in runs.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "run", "n"])

    return texts.mapInArrow(counts, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def count_levels(texts: DataFrame) -> DataFrame:
    """Runs of one to four characters in each language's texts (text, lang), by ``length``.

    ``seen`` is how often a run occurs.  ``count`` is the same for the longest runs; for others it is
    the number of different characters before them.  ``total`` adds up ``count`` over all runs that
    differ only in the last character.
    """
    level = stored(count_runs(texts).select("lang", "run", F.col("n").alias("count"), F.col("n").alias("seen")))
    levels = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            ending = F.col("run").bitwiseAND(F.lit((1 << 16 * length) - 1)).alias("run")
            level = level.groupBy("lang", ending).agg(F.count(F.lit(1)).alias("count"), F.sum("seen").alias("seen"))
        # At most one row for each character.
        alike = Window.partitionBy("lang", F.shiftrightunsigned("run", 16))
        levels.append(level.select("lang", F.lit(length).alias("length"), "run", "count", "seen", F.sum("count").over(alike).alias("total")))
    return stored(reduce(DataFrame.unionByName, levels))


class LanguageIdentifier:
    def __init__(self, languages: list[str], models: list[LanguageModel], limits: np.ndarray):
        self.languages, self.models, self.limits = languages, models, limits

    @classmethod
    def fit(cls, texts: DataFrame) -> LanguageIdentifier:
        """Learn from ``texts`` (text, lang); rows without a language teach nothing."""
        texts = texts.where(F.col("lang").isNotNull()).select("text", "lang")
        runs = count_levels(texts)
        # Discounts and totals come from all runs, so leaving out rare ones changes no other estimate.
        often = [F.count_if(F.col("count") == n).alias(name) for n, name in ((1, "once"), (2, "twice"))]
        discounts = {
            (r["lang"], r["length"]): r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] and r["twice"] else 0.5
            for r in runs.groupBy("lang", "length").agg(*often).collect()
        }
        sizes = runs.where(F.col("length") == 1).groupBy("lang").agg(F.sum("seen").alias("size"))
        common = runs.join(F.broadcast(sizes), "lang").where(F.col("seen") >= RAREST_SHARE * F.col("size"))
        table = common.select("lang", "length", "run", "count", "total").toArrow()
        languages, models = sorted({lang for lang, _ in discounts}), []
        for lang in languages:
            own, levels = table.filter(pc.equal(table["lang"], lang)), []
            for length in range(1, ORDER + 1):
                run, count, total = own.filter(pc.equal(own["length"], length)).select(["run", "count", "total"])
                levels.append((run.to_numpy().view(np.uint64), count.to_numpy(), total.to_numpy(), discounts[lang, length]))
            models.append(LanguageModel(levels))
        identifier = cls(languages, models, np.full(len(languages), np.inf))
        if languages:
            known = identifier.predict(texts).where("lang_pred = lang")
            limits = known.groupBy("lang").agg(F.percentile_approx("entropy", 1 - REJECTED_SHARE).alias("limit"))
            for row in limits.collect():
                identifier.limits[languages.index(row["lang"])] = row["limit"]
        return identifier

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` (text and other columns) with lang_pred, score, entropy and accepted.

        ``score`` compares the best language with the others; ``entropy`` is the best
        model's nats a character (0 without letters or models); ``accepted`` is false if
        the text is stranger to its language than nearly all training texts.  Null
        texts and texts without letters, or any text if nothing was learned, are
        ``und`` with score 0.  Every row is judged by its text alone.  Columns of
        ``docs`` with the names of the new ones are replaced.
        """
        names = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "entropy", "accepted")]
        docs = docs.select("text", *names)
        model = docs.sparkSession.sparkContext.broadcast((self.languages, self.models, self.limits))

        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages, models, limits = model.value
            scorer = Scorer(models)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                entropies, sizes = scorer.entropies(texts) if languages else (None, np.zeros(len(texts)))
                lettered = sizes > 0
                best = entropies.argmin(axis=1) if languages else np.zeros(len(texts), int)
                least = entropies.min(axis=1) if languages else np.zeros(len(texts))
                lead = (entropies - least[:, None]) * np.minimum(sizes, 50)[:, None] if languages else np.zeros((len(texts), 1))
                found = [languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                score = np.where(lettered, 1 / np.exp(-lead).sum(axis=1), 0.0)
                accepted = lettered & (least <= limits[best]) if languages else lettered
                columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string()), pa.array(score), pa.array(least), pa.array(accepted)], [*names, "lang_pred", "score", "entropy", "accepted"])

        kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
        return docs.mapInArrow(label, f"{kinds}, lang_pred string, score double, entropy double, accepted boolean")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents (by a hash of the id) is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    identifier = LanguageIdentifier.fit(docs.where(~F.col("held_out")).select("text", "lang"))
    return identifier.predict(docs.select("doc_id", "held_out", "text")).select("doc_id", "held_out", "lang_pred", "score", "accepted")
