"""Parsing uploaded CSV files held as text, one file per row.

Record boundaries depend on quotes, which only a scan from the file's start can
know, so each file is split into fields inside one task.  Everything after that
- header mapping, null tokens, field count checks, typing - is done with
built-in column expressions.

One row per record after the header: ``file_id``, ``record_no`` (from 1, blank
lines skipped), ``header`` and ``fields`` (arrays of text) and ``raw_text``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.functions.text import CSV_NULL_TOKENS, null_tokens_to_null

RECORD_SCHEMA = "file_id long, record_no int, header array<string>, fields array<string>, raw_text string"
ROWS_AT_ONCE = 5000
# A field: quoted text (to the end of the file if no quote matches) and plain text, then what ends it.
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)(?:"|\Z))?((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|\Z)')


def split_records(content: str) -> Iterator[tuple[list[str], str]]:
    """Fields and raw text of every record that is not a blank line; LF or CRLF ends one outside quotes."""
    at = start = 1 if content.startswith("\ufeff") else 0
    fields: list[str] = []
    while at < len(content) or fields:
        match = FIELD.match(content, at)
        quoted, plain, end = match.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = match.end()
        if end != ",":
            raw = content[start : match.start(3)]
            if raw:
                yield fields, raw
            fields, start = [], at


def _records_of(files: pd.DataFrame) -> Iterator[tuple]:
    for file_id, content in zip(files["file_id"], files["content"]):
        header = None
        for number, (fields, raw) in enumerate(split_records(content or "")):
            header = header or fields
            if number:
                yield int(file_id), number, header, fields, raw


def _tokenize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        records = _records_of(batch)
        while rows := list(islice(records, ROWS_AT_ONCE)):
            yield pd.DataFrame(rows, columns=["file_id", "record_no", "header", "fields", "raw_text"])


def csv_records(files: DataFrame) -> DataFrame:
    """Split every file's content into records, each with its file's header.

    The code is shipped with the task by value, so executors need only the
    standard library and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("file_id", "content").mapInPandas(_tokenize_batches, RECORD_SCHEMA)


def csv_cells(records: DataFrame) -> DataFrame:
    """Long form of well-formed records: one row per record and header position.

    Records whose field count differs from the header's give no rows; values
    equal to a CSV null token become null; headers and values stay untrimmed.
    """
    good = records.where(F.size("fields") == F.size("header"))
    cells = good.select(
        "file_id", "record_no", F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("v")))
    )
    return cells.select(
        "file_id",
        "record_no",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        F.col("col.h").alias("header"),
        null_tokens_to_null(F.col("col.v"), CSV_NULL_TOKENS).alias("value"),
    )


def _readings() -> dict:
    """Each type's reading of a value, null if it does not fit; in the order in which types are tried."""
    value, number = F.col("value"), r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    # Whole numbers beyond 15 digits are no doubles: those would change them.
    exact = value.rlike(number) & ~value.rlike(r"^[+-]?[0-9]{16,}$")
    return {
        "bigint": F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint")),
        "double": F.when(exact, value.try_cast("double")),
        "date": F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd")),
        "boolean": F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true"),
    }


def infer_cell_types(cells: DataFrame) -> DataFrame:
    """Cells with the type inferred for their file's column and the value cast to it.

    A column's type is the first of bigint, double, date, boolean that can hold
    every non-null value of that column in that file; otherwise, and for columns
    without values, string.
    """
    readings = _readings()
    fits = [(F.bool_and(F.col("value").isNull() | r.isNotNull()) & (F.count("value") > 0)).alias(t) for t, r in readings.items()]
    per_column = cells.groupBy("file_id", "column_no").agg(*fits)
    inferred = None
    for t in readings:
        inferred = F.when(F.col(t), F.lit(t)) if inferred is None else inferred.when(F.col(t), F.lit(t))
    per_column = per_column.select("file_id", "column_no", inferred.otherwise(F.lit("string")).alias("inferred_type"))
    typed = cells.join(per_column, ["file_id", "column_no"])
    t = F.col("inferred_type")
    return typed.select(
        "file_id",
        "record_no",
        "column_no",
        "header",
        "inferred_type",
        "value",
        F.when(t == "bigint", readings["bigint"]).alias("long_value"),
        F.when(t.isin("bigint", "double"), F.col("value").try_cast("double")).alias("double_value"),
        F.when(t == "date", readings["date"]).alias("date_value"),
        F.when(t == "boolean", readings["boolean"]).alias("boolean_value"),
    )
