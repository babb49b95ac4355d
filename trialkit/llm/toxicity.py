"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed to embeddings; filters of several widths slide over them and the
largest response of each filter over the whole text feeds a logistic output.  The
threshold is set per language on texts kept apart from training.  The language is
guessed from the words themselves, so a score depends on the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.sources.tables import read_table

BUCKETS = 1 << 16
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Bounds on the labelled texts that the classifier learns from.
TOXIC_TEXTS = 3000
OTHER_TEXTS = 6000
# Longer texts (in characters) are scored but not learned from.
LONGEST_LEARNED = 50_000
# Words in fewer learned texts than this are ignored.
LEAST_TEXTS = 4
# Texts of average toxicity that every word is taken to occur in besides its own.
PRIOR_TEXTS = 20
EPOCHS = 3
BATCH_TEXTS = 64
INITIAL_SPREAD = 0.02
LEARNING_RATE = 0.04
THRESHOLD = 0.7
WORDS_AT_ONCE = 1 << 19
NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Hash buckets (1 and up) of each text's words, letter case and signs aside; null has none."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    stripped = (NOT_LETTERS.sub("", word) for word in coded.dictionary.to_pylist())
    buckets = np.array([1 + crc32(w.encode()) % (BUCKETS - 1) if w else 0 for w in stripped] or [0], np.int32)
    flat = buckets[coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)]
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    return [part[part > 0] for part in np.split(flat, ends[:-1])] if len(texts) else []


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words in one row with empty places after each text, and where each text starts."""
    gap = np.zeros(max(WIDTHS), np.int32)
    starts = np.cumsum([0, *[len(t) + len(gap) for t in texts[:-1]]])
    return np.concatenate([x for t in texts for x in (t, gap)]), starts


class ToxicityModel:
    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, INITIAL_SPREAD, (BUCKETS, EMBEDDING)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (w * EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.output = random.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.known = np.zeros(BUCKETS, bool)
        self.word_languages = np.zeros((BUCKETS, 1), np.float32)
        self.thresholds = np.zeros(1)

    def _responses(self, words: np.ndarray) -> np.ndarray:
        """Response of every filter at each place of ``words``."""
        vectors = self.embedding[words] * self.known[words][:, None]
        vectors = np.concatenate([vectors, np.zeros((max(WIDTHS), EMBEDDING), np.float32)])
        return np.concatenate(
            [
                sum(vectors[k : k + len(words)] @ f[k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(w))
                for w, f in zip(WIDTHS, self.filters)
            ],
            axis=1,
        )

    def _pooled(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in every text, and where it was."""
        responses = self._responses(words)
        largest = np.maximum.reduceat(responses, starts, axis=0)
        text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(words)]))
        at = np.zeros(largest.shape, np.int64)
        hit, column = np.nonzero(responses == largest[text])
        at[text[hit], column] = hit
        return np.maximum(largest + self.biases, 0), at

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, languages: np.ndarray, stands_for: np.ndarray) -> ToxicityModel:
        """Train on four fifths of the texts and set each language's threshold on the rest.

        Each text ``stands_for`` so many labelled ones: thresholds suit their mix, not that of the sample.
        """
        random = np.random.default_rng(1)
        names, language = np.unique(languages.astype(str), return_inverse=True)
        counts = np.full((BUCKETS, len(names)), 0.1)
        for words, at in zip(texts, language):
            np.add.at(counts[:, at], words, 1)
        self.word_languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        self.thresholds = np.zeros(len(names))
        order = random.permutation(len(texts))
        held, train = order[: len(order) // 5], order[len(order) // 5 :]
        in_texts, in_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for i in train:
            in_texts[np.unique(texts[i])] += 1
            in_toxic[np.unique(texts[i])] += toxic[i]
        self.known = in_texts >= LEAST_TEXTS
        # One embedding dimension starts as a word's smoothed log-odds of toxic texts, and one filter reads it.
        share = np.clip(toxic[train].mean(), 0.01, 0.99)
        odds = (in_toxic + PRIOR_TEXTS * share) / (in_texts - in_toxic + PRIOR_TEXTS * (1 - share))
        self.embedding[:, 0] = np.log(odds * (1 - share) / share)
        self.filters[0][:, 0] = np.eye(EMBEDDING)[0]
        self.output[0] = 1
        weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
        parameters = [self.embedding, *self.filters, self.biases, self.output, self.offset]
        squares = [np.full(p.shape, 1e-6, np.float32) for p in parameters]
        for epoch in range(EPOCHS):
            for batch in np.array_split(random.permutation(train), max(1, len(train) // BATCH_TEXTS)):
                if not len(batch):
                    continue
                words, starts = _joined([texts[i] for i in batch])
                pooled, at = self._pooled(words, starts)
                chance = 1 / (1 + np.exp(-(pooled @ self.output + self.offset)))
                error = ((chance - toxic[batch]) * weight[batch] / len(batch)).astype(np.float32)
                back = error[:, None] * self.output * (pooled > 0)
                touched, slopes = [], []
                padded = np.r_[words, np.zeros(max(WIDTHS), np.int32)]
                filter_slopes = []
                for n, (w, f) in enumerate(zip(WIDTHS, self.filters)):
                    own, places = back[:, n * FILTERS : (n + 1) * FILTERS], at[:, n * FILTERS : (n + 1) * FILTERS]
                    slope = np.zeros_like(f)
                    for k in range(w):
                        ids = padded[places + k]
                        part = slice(k * EMBEDDING, (k + 1) * EMBEDDING)
                        slope[part] = np.einsum("tf,tfe->ef", own, self.embedding[ids] * self.known[ids][..., None])
                        touched.append(ids.ravel())
                        slopes.append((own[..., None] * f[part].T[None]).reshape(-1, EMBEDDING))
                    filter_slopes.append(slope)
                rows, where = np.unique(np.concatenate(touched), return_inverse=True)
                embedding_slope = np.zeros((len(rows), EMBEDDING), np.float32)
                np.add.at(embedding_slope, where, np.concatenate(slopes))
                squares[0][rows] += embedding_slope**2
                self.embedding[rows] -= LEARNING_RATE * embedding_slope / np.sqrt(squares[0][rows])
                others = [*filter_slopes, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]
                for parameter, square, slope in zip(parameters[1:], squares[1:], others):
                    square += slope**2
                    parameter -= LEARNING_RATE * slope / np.sqrt(square)
        if len(held):
            logits, guessed = self.logits([texts[i] for i in held])
            overall = self._best_threshold(logits, toxic[held], stands_for[held])
            for n in range(len(names)):
                own = guessed == n
                enough = min((toxic[held][own] == 1).sum(), (toxic[held][own] == 0).sum()) >= 10
                self.thresholds[n] = self._best_threshold(logits[own], toxic[held][own], stands_for[held][own]) if enough else overall
        return self

    @staticmethod
    def _best_threshold(logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
        """The middle of the gap between two logits that gives the best F1 score, each text counted ``rows`` times."""
        order = np.argsort(-logits)
        found = np.cumsum((toxic * rows)[order])
        f1 = 2 * found / (np.cumsum(rows[order]) + max(found[-1], 1))
        best = int(f1.argmax())
        ranked = logits[order]
        return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)

    def logits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Raw outputs and guessed languages; words are taken in blocks, so a long text needs no more memory."""
        words, starts = _joined(texts)
        largest = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        likely = np.zeros((len(texts), self.word_languages.shape[1]))
        for first in range(0, len(words), WORDS_AT_ONCE):
            block = words[first : first + WORDS_AT_ONCE]
            inside = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + len(block)))
            cuts = np.maximum(starts[inside] - first, 0)
            # Filters at the end of the block reach into the next one.
            responses = self._responses(words[first : first + len(block) + max(WIDTHS)])[: len(block)]
            largest[inside] = np.maximum(largest[inside], np.maximum.reduceat(responses, cuts, axis=0))
            likely[inside] += np.add.reduceat(self.word_languages[block], cuts, axis=0)
        return np.maximum(largest + self.biases, 0) @ self.output + self.offset, likely.argmax(axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; a text at its language's threshold gets ``THRESHOLD``."""
        if not len(texts):
            return np.zeros(0)
        outputs, languages = self.logits(word_buckets(texts))
        shifted = outputs - self.thresholds[languages] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, toxic); a bounded, repeatable sample of them.

    Rows without a label, id or text and very long texts teach nothing.  Without any
    labels the model gives every text the same low score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for value, most in ((1, TOXIC_TEXTS), (0, OTHER_TEXTS))
    ]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series(word_buckets(pa.array(texts, pa.string())))

    rows = docs.where(F.length("text") <= LONGEST_LEARNED).select("doc_id", "text", "lang").join(sample, "doc_id")
    table = rows.select("doc_id", buckets("text").alias("words"), "toxic", F.coalesce("lang", F.lit("")).alias("lang")).toArrow()
    table = table.sort_by("doc_id")
    texts = [words.values.to_numpy() for words in table.column("words").combine_chunks()]
    model = ToxicityModel()
    toxic = table.column("toxic").to_numpy().astype(np.float64)
    if not len(texts) or not 0 < toxic.mean() < 1:
        model.output[:] = 0
        model.thresholds[:] = 5
        return model
    stands_for = np.where(toxic == 1, labelled[1] / toxic.sum(), labelled[0] / (1 - toxic).sum())
    return model.fit(texts, toxic, np.array(table.column("lang").to_pylist()), stands_for)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``; null and empty texts are scored as texts without words.

    Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(shared.value.scores(pa.array(texts, pa.string())))

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a third of them (by a hash of the id) is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
