"""Prepares a text corpus: quality rules, repeated lines, near duplicates, benchmark text, then the mix of sources.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps;
its result is written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm import decontamination, line_frequency, repeated_lines, simhash_groups, source_mix
from trialkit.llm.storage import stored
from trialkit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines of the others."""
    return line_frequency.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document without any line left goes."""
    cut = repeated_lines.remove_repeated_lines(docs)
    return cut.where((F.col("n_removed") == 0) | F.col("doc.text").rlike(line_frequency.WORD)).select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_groups.keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark text; documents mostly made of it go."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the documents of the mix, with a ``copies`` column."""
    return source_mix.sample_mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
