"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change is a text with sign +1 (new) or -1 (gone); a revised document is one of
each.  A batch of changes becomes additive totals, appended to a table.  A row in the
table's log commits them once they are complete.  A batch that is committed again adds
equal totals, of which readers take one set, so a retry after a failure changes nothing.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.operators.lineage import ensure_checkpoint_dir
from trialkit.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern can't look back over very long white space, all of which but the last character is one part.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")
GROUP = ("source", "lang", "tokenizer")
TOTALS = ("documents", "tokens", "chars")


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    tokens = start = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        tokens += len(encoding.encode_ordinary(text[start : space.start()]))
        tokens += len(encoding._encode_single_piece(text[space.start() : end]))
        start = end
    return tokens + len(encoding.encode_ordinary(text[start:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of each text under a tiktoken rank file's content (about 1 MB, sent to every task)."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        for texts in parts:
            yield pd.Series([count_tokens(encoding, t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def signed_totals(changes: DataFrame, tokenizer_path: str) -> DataFrame:
    """Additive totals of ``changes`` (text, source, lang, sign) by source, lang and tokenizer.

    Null and empty texts have no tokens but count as documents; null sources and
    languages are groups of their own; repeated rows count each time; a null sign counts
    as zero; an empty batch has no totals.
    """
    with open(tokenizer_path, "rb") as file:
        ranks = file.read()
    counted = changes.select(
        "source",
        "lang",
        F.lit(os.path.basename(tokenizer_path)).alias("tokenizer"),
        F.coalesce("sign", F.lit(0)).cast("long").alias("documents"),
        token_count(F.col("text"), ranks).alias("tokens"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
    )
    sums = [F.sum("documents").alias("documents"), *[F.sum(F.col(c) * F.col("documents")).alias(c) for c in ("tokens", "chars")]]
    return counted.groupBy(*GROUP).agg(*sums)


def commit_batch(totals: DataFrame, table: str, batch_id: str) -> None:
    """Add a batch's totals to the folder ``table``; committing it again has no effect on reads."""
    attempt = uuid4().hex
    totals.select(*GROUP, *TOTALS).write.parquet(f"{table}/totals/attempt={attempt}")
    row = totals.sparkSession.range(1).select(F.lit(batch_id).alias("batch"), F.lit(attempt).alias("attempt"))
    row.write.mode("append").parquet(f"{table}/commits")


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Current totals over all committed batches, without groups that are empty by now."""
    chosen = spark.read.parquet(f"{table}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    log = spark.read.parquet(f"{table}/totals")
    sums = log.join(chosen, "attempt", "left_semi").groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in TOTALS])
    return sums.where(" OR ".join(f"{c} <> 0" for c in TOTALS))


def token_rollup_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents, committed as one batch of new texts.

    ``tokenizer_dir`` holds the vocabulary file (default: environment variable TOKENIZER_DIR).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    table = f"{ensure_checkpoint_dir(spark)}/token-rollup-{uuid4().hex}"
    changes = read_table(spark, tables_dir, "documents").select("text", "source", "lang", F.lit(1).alias("sign"))
    commit_batch(signed_totals(changes, path), table, "documents")
    return read_rollup(spark, table)
