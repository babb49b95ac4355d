"""Registry exports stored as files: reading CSV with Spark's own reader, appending tables.

Large exports should be read straight from storage rather than through a
text column: Spark's CSV source splits files across tasks (unless records
span lines, which forces one task per file) and prunes columns early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.text import CSV_NULL_TOKENS, null_tokens_to_null
from trialkit.sources.tables import RAW_TEXT_COLUMNS

# Normalised export headers that land in a differently named raw column.
RAW_COLUMN_RENAMES = {"phase": "phases"}


def normalized_name(header: str) -> str:
    """Strip, lower-case and turn each character outside [a-z0-9_] into ``_``."""
    text = header.strip().lower()
    return "".join(ch if ("a" <= ch <= "z" or "0" <= ch <= "9" or ch == "_") else "_" for ch in text)


def normalize_column_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised header (then ``renames``); the first of equal names wins."""
    renames = RAW_COLUMN_RENAMES if renames is None else renames
    # Positional names first: Spark resolves names case-insensitively, so equal spellings would clash.
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    seen: set[str] = set()
    cols = []
    for position, name in enumerate(df.columns):
        target = normalized_name(name.lstrip("\ufeff"))
        target = renames.get(target, target)
        if target in seen:
            continue
        seen.add(target)
        cols.append(F.col(f"_c{position}").alias(target))
    return positional.select(*cols)


def read_registry_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read headed registry CSV files as raw registry rows (all text, missing spellings null).

    Columns are matched by normalised header; raw columns a file lacks are
    null, extra columns are dropped.  ``multiline`` allows quoted line breaks
    but makes each file a single task; turn it off for line-per-record files.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    named = normalize_column_names(raw)
    present = set(named.columns)
    return named.select(
        *[
            (null_tokens_to_null(F.col(c), CSV_NULL_TOKENS) if c in present else F.lit(None).cast("string")).alias(c)
            for c in RAW_TEXT_COLUMNS
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with column types inferred by Spark from the values."""
    return spark.read.option("header", "true").option("inferSchema", "true").option("multiLine", "true").option(
        "escape", '"'
    ).csv(path)


def append_table(df: DataFrame, target: str, **jdbc_properties) -> DataFrame:
    """Append ``df`` to a table and return the table as stored.

    ``target`` is a Parquet folder, or a ``jdbc:`` URL followed by ``#table``
    (for example ``jdbc:postgresql://host/db#studies``) to append through JDBC
    with the given connection properties.
    """
    spark = df.sparkSession
    if target.startswith("jdbc:"):
        url, _, table = target.partition("#")
        df.write.mode("append").jdbc(url, table, properties=jdbc_properties)
        return spark.read.jdbc(url, table, properties=jdbc_properties)
    df.write.mode("append").parquet(target)
    return spark.read.parquet(target)
