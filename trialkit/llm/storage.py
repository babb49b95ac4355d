"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.operators.lineage import ensure_checkpoint_dir

# Texts and larger values: rows that Spark reads at once, and bytes that a Python function gets at once.
LARGE_ROWS = {"spark.sql.parquet.columnarReaderBatchSize": "32", "spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs inside the block; the earlier ones come back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, large_rows: bool = False, page_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet beside the session's checkpoints and read it back.

    Later steps start from the files: a lost executor repeats nothing before
    them, scans read only the columns they need, and Spark knows the table's
    size when it chooses how to join.  Executors hold whole batches and pages in
    memory: ``large_rows`` makes the batches that ``df`` reads small, ``page_rows``
    limits the rows of a page in the files.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    pages = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    with settings(df.sparkSession, LARGE_ROWS if large_rows else {}):
        df.write.options(**pages).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_ref(id_col: str = "doc_id", text_col: str = "text"):
    """Identity of a text row: its id and a hash of its text, packed in one never-null column.

    Equality on the packed column treats nulls as equal, so rows without an id
    join too.  Rows equal in id and text share one identity and one decision.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))
