"""Session helpers: the shared work folder, ANSI scoping and size-checked broadcasts."""

from __future__ import annotations

import contextlib
import datetime as dt
import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Catalog-sized sides are broadcast only when they hold at most this many rows and
# their rows, written as JSON text, take at most this many bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# For written tables: most of their bytes are ids in hexadecimal digits, which this codec halves.
COMPRESSION = "zstd"


def as_utc(now: dt.datetime | str | None) -> dt.datetime:
    """Normalise a cycle timestamp to an aware UTC datetime."""
    if now is None:
        return DEFAULT_NOW
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def now_lit(now: dt.datetime | str | None) -> F.Column:
    return F.lit(as_utc(now)).cast("timestamp")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables, stream checkpoints and logs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so the setting is required.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="careplan-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder; nothing is ever reused or removed."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written to a new folder and read back, so that later steps read it instead of computing it again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def ansi_off(spark: SparkSession):
    """Build and analyse expressions with ANSI off, so x/0 is NULL as in the rule dialect.

    Division and casts fix their evaluation mode when analysed, so the setting can be
    restored as soon as the plan is built.
    """
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``max_bytes`` of JSON text.

    It is measured each time, as files may have changed since; use it on catalog tables.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))).alias("b"),
    ).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` is within both bounds.

    Use on catalog-sized or already materialised frames; larger inputs are left to the
    planner and adaptive execution.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


@contextlib.contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, on the executors' disks, instead of in their memory.

    A stream that goes on from a checkpoint keeps the kind of store with which the checkpoint began.
    """
    prefix = "spark.sql.streaming.stateStore."
    settings = {prefix + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                # Counting the rows kept would cost one more look-up for each row written.
                prefix + "rocksdb.trackTotalNumberOfRows": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def quiet_analysis_errors():
    """Silence the error log PySpark writes for each expected analysis failure."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    before = logger.level
    logger.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        logger.setLevel(before)


@contextlib.contextmanager
def absent_path():
    """Pass over the error that a path doesn't exist; every other error is raised."""
    try:
        yield
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
