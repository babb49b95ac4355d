"""Reading the registry's Parquet tables and choosing where jobs write."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions.text import NULL_TOKENS, null_tokens_to_null
from trialkit.operators.lineage import ensure_checkpoint_dir

# Text columns of a raw registry record, as exported.
RAW_TEXT_COLUMNS = (
    "brief_title",
    "full_title",
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "overall_status",
    "study_type",
    "phases",
    "start_date",
    "standard_age",
    "primary_purpose",
    "conditions",
    "enrollment",
)

OUTPUT_DIR_CONF = "trialkit.output.dir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised.

    A first write that was stopped leaves a folder without data: that is nothing, too.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def null_raw_tokens(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn exact missing-value spellings into nulls in every raw text column present."""
    cols = [c for c in RAW_TEXT_COLUMNS if c in raw.columns]
    return raw.withColumns({c: null_tokens_to_null(F.col(c), tokens) for c in cols})


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw registry rows with missing-value spellings as nulls (copies kept)."""
    return null_raw_tokens(read_table(spark, tables_dir, "trial_records"))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``trialkit.output.dir`` when set, else a ``trialkit`` folder in the
    session's warehouse directory.  Spark's default warehouse lies on the disk
    of the machine that runs the driver, which the executors of a cluster do not
    share; there the folder stands beside the session's checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.sql.warehouse.dir")
    unset = urlparse(shared).path.rstrip("/") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and spark.sparkContext.master.partition("[")[0] != "local":
        # Spark gives each session a folder of its own in the one that is configured; later sessions find only the latter.
        shared = ensure_checkpoint_dir(spark).rpartition("/")[0]
    return f"{shared.rstrip('/')}/trialkit"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: list[tuple[str, str]]) -> DataFrame:
    """A small frame of driver-side values (reports, logs), built from literals on the JVM side.

    ``schema`` lists (name, Spark SQL type) pairs.  No Python worker is involved,
    unlike ``createDataFrame`` over a Python list.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in schema])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, schema)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
