"""Jobs over uploaded CSV files: text cells, inferred types, and delivery into raw registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.text import CSV_NULL_TOKENS, normalize_header, null_tokens_to_null
from trialkit.operators.lineage import checkpoint
from trialkit.sources.csv_text import csv_cells, csv_records, infer_cell_types
from trialkit.sources.snapshots import new_snapshot_id
from trialkit.sources.tables import RAW_TEXT_COLUMNS, output_root, read_table

# Raw registry columns and the normalised CSV headers that fill them; the first such header of a file counts.
DELIVERY_HEADERS = {c: (c,) for c in RAW_TEXT_COLUMNS}
DELIVERY_HEADERS["phases"] = ("phases", "phase")


def delivered_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw registry rows of well-formed records, quarantined records with their raw text).

    Each file's header is normalised once; a column is filled from the first
    header position whose normalised name maps to it, by array lookup, so no
    cell-level shuffle is needed.
    """
    normalized = F.transform("header", lambda h: normalize_header(h))
    body = records.withColumn("_norm", normalized)

    def value_of(target: str):
        positions = [F.nullif(F.array_position("_norm", F.lit(name)), F.lit(0)) for name in DELIVERY_HEADERS[target]]
        first = F.array_min(F.array(*positions))
        return null_tokens_to_null(F.element_at("fields", first.cast("int")), CSV_NULL_TOKENS).alias(target)

    good = body.where(F.size("fields") == F.size("header"))
    parsed = good.select("file_id", "record_no", *[value_of(c) for c in RAW_TEXT_COLUMNS])
    quarantined = body.where(F.size("fields") != F.size("header")).select(
        "file_id", "record_no", F.size("fields").alias("field_count"), F.size("header").alias("header_count"), "raw_text"
    )
    return parsed, quarantined


def ingest_deliveries(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Append the files' records to the raw table under ``root`` and return the rows of these files.

    Malformed records go to the ``quarantine`` table.  Every run is a delivery of
    its own; a log names each file's delivery, and only the latest one counts, so
    delivering a file again replaces all its rows even if it has none left.
    """
    delivery = new_snapshot_id()
    records = checkpoint(csv_records(files))
    for df, name in zip(delivered_records(records), ("raw_records", "quarantine")):
        df.write.parquet(f"{root}/{name}/delivery={delivery}")
    files.select("file_id", F.lit(delivery).alias("delivery")).write.mode("append").parquet(f"{root}/deliveries")
    latest = spark.read.parquet(f"{root}/deliveries").groupBy("file_id").agg(F.max("delivery").alias("delivery"))
    latest = latest.join(files.select("file_id"), "file_id", "left_semi")
    raw = spark.read.parquet(f"{root}/raw_records").join(latest, ["file_id", "delivery"], "left_semi")
    return raw.select("file_id", "record_no", *RAW_TEXT_COLUMNS)


# ---------------------------------------------------------------- entry points


def csv_scan_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV files as text cells by file, record and column."""
    return csv_cells(csv_records(read_table(spark, tables_dir, "csv_files")))


def csv_scan_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV cells with a type inferred per file and column; the files are parsed once."""
    return infer_cell_types(checkpoint(csv_cells(csv_records(read_table(spark, tables_dir, "csv_files")))))


def csv_delivery_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the uploads, quarantine malformed records, append parsed rows to the raw table and return them."""
    return ingest_deliveries(spark, read_table(spark, tables_dir, "csv_files"), f"{output_root(spark)}/csv_delivery")
