"""Publishing several tables together as one snapshot, and reading the newest one.

Parquet folders cannot be replaced atomically as a group, so every run writes
its tables into a fresh snapshot folder that no reader looks at yet.  Only
after all tables are written does the run append one row to the publish log;
that append is the commit point.  Readers take the newest snapshot named in
the log, so they see the previous complete snapshot or the new one, never a
mix, and a run that fails before the append leaves the previous one in place.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialkit.sources.tables import literal_rows, read_if_present

PUBLISH_LOG = "_publish_log"

_LOG_COLUMNS = [("snapshot_id", "string"), ("published_at", "timestamp"), ("table_name", "string"), ("row_count", "bigint")]


def new_snapshot_id() -> str:
    """Sortable by creation time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet", **options) -> int:
    """Write ``df`` and return its row count, observed during the same pass."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt).options(**options).save(path)
    return int(obs.get["rows"])


def publish_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    snapshot_id: str | None = None,
    already_written: tuple[str, ...] = (),
) -> tuple[str, dict[str, int]]:
    """Write every table into a new snapshot folder, then commit it in the publish log.

    ``already_written`` names tables the caller wrote into the snapshot folder
    itself; they are counted from the folder and committed with the rest.
    """
    sid = snapshot_id or new_snapshot_id()
    counts = {name: write_counted(df, f"{root}/snapshots/{sid}/{name}") for name, df in tables.items()}
    for name in already_written:
        counts[name] = spark.read.parquet(f"{root}/snapshots/{sid}/{name}").count()
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    log_rows = [(sid, now, name, n) for name, n in counts.items()]
    literal_rows(spark, log_rows, _LOG_COLUMNS).coalesce(1).write.mode("append").parquet(f"{root}/{PUBLISH_LOG}")
    return sid, counts


def latest_snapshot_id(spark: SparkSession, root: str) -> str | None:
    """The newest committed snapshot, or None when nothing was published."""
    log = read_if_present(spark, f"{root}/{PUBLISH_LOG}")
    if log is None:
        return None
    row = log.agg(F.max("snapshot_id").alias("sid")).first()
    return row["sid"] if row else None


def read_snapshot(spark: SparkSession, root: str, table: str, snapshot_id: str | None = None) -> DataFrame:
    """One table of a committed snapshot (the newest by default)."""
    sid = snapshot_id or latest_snapshot_id(spark, root)
    if sid is None:
        raise FileNotFoundError(f"no snapshot has been published under {root}")
    return spark.read.parquet(f"{root}/snapshots/{sid}/{table}")
