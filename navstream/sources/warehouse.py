"""The raw table and the session table, kept as Parquet folders partitioned by load batch.

Each load writes its own ``batch_key`` partition.  A retried batch rewrites
only its own partition (dynamic partition overwrite), so a retry never
duplicates rows, and loads from different writers never touch each other's
rows.  File loads append to ``file``; the seed backfill owns ``seed``; the session
stream merges its own batches (see :mod:`navstream.streaming.merging`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = (
    "raw VARIANT, source_file STRING, line_number BIGINT, ingested_at TIMESTAMP, source_partition INT, batch_key STRING"
)
RAW_COLUMNS = ("raw", "source_file", "line_number", "ingested_at", "source_partition")

SESSION_SCHEMA = (
    "project STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, total_views BIGINT, "
    "total_bytes BIGINT, loaded_at TIMESTAMP, origin STRING, batch_key STRING"
)
SESSION_COLUMNS = (
    "project", "session_start", "session_end", "events", "total_views", "total_bytes", "loaded_at", "origin"
)

#: What is kept of the merges of a stream's small batches.
MERGE_SCHEMA = "stream STRING, number BIGINT, up_to BIGINT, open STRING, live ARRAY<STRING>"

FILE_BATCH = "file"
SEED_BATCH = "seed"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).schema
    except AnalysisException:
        return False
    return True


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table at ``path`` when nothing is there yet."""
    if not _exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_key").parquet(path)


def ensure_raw_table(spark: SparkSession, path: str) -> None:
    ensure_table(spark, path, RAW_SCHEMA)


def ensure_session_table(spark: SparkSession, path: str) -> None:
    ensure_table(spark, path, SESSION_SCHEMA)


def ensure_tables(spark: SparkSession, raw_table: str, session_table: str) -> None:
    """Create the raw table and the session table when they are absent."""
    ensure_raw_table(spark, raw_table)
    ensure_session_table(spark, session_table)


def truncate_sessions(spark: SparkSession, session_table: str) -> None:
    """Empty the session table before a rebuild (streams into it must then use a fresh checkpoint)."""
    truncate_table(spark, session_table, SESSION_SCHEMA)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table; ``raw`` is a VARIANT, or JSON text in tables written by older loaders."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.read.schema(RAW_SCHEMA).parquet(path)


@dataclass
class Merged:
    """The last merge of a stream: its number, its last batch, and the partitions that hold its sessions."""

    number: int = 0
    up_to: int = -1
    open: str | None = None
    live: list[str] = field(default_factory=list)


def merge_table(session_table: str) -> str:
    return session_table.rstrip("/") + "_merges"


def last_merges(spark: SparkSession, session_table: str) -> dict[str, Merged]:
    """The last merge of every stream into the table."""
    try:
        rows = spark.read.parquet(merge_table(session_table)).collect()  # two for each stream at most
    except AnalysisException:
        return {}
    return {r.stream: Merged(r.number, r.up_to, r.open, r.live) for r in sorted(rows, key=lambda r: r.number)}


def _current(merges: dict[str, Merged]) -> Column:
    """Rows that count: no batch that was merged since, and no merge that was replaced or never finished."""
    live = [name for merged in merges.values() for name in merged.live]
    shown = ~F.col("batch_key").startswith("merged-") | F.col("batch_key").isin(live)
    for stream, merged in merges.items():
        in_slot = F.col("batch_key").startswith(f"stream-{stream}-")
        shown = shown & ~(in_slot & F.coalesce(F.col("batch_id") <= merged.up_to, F.lit(False)))
    return shown


def read_session_batches(spark: SparkSession, session_table: str) -> DataFrame:
    """The session table with each session once, ``batch_key`` and ``batch_id``, the stream batch that wrote it."""
    table = spark.read.schema(f"{SESSION_SCHEMA}, batch_id BIGINT").parquet(session_table)
    return table.where(_current(last_merges(spark, session_table)))


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    return read_session_batches(spark, path).drop("batch_id")


def append_batch(rows: DataFrame, path: str, batch_key: str) -> None:
    """Append rows to the ``batch_key`` partition (loads that may repeat, such as file reloads)."""
    rows.withColumn("batch_key", F.lit(batch_key)).write.mode("append").partitionBy("batch_key").parquet(path)


def replace_batch(rows: DataFrame, path: str, batch_key: str) -> None:
    """Make ``rows`` the whole content of the ``batch_key`` partition, leaving other partitions alone.

    Without any rows the partition is emptied.
    """
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_key={batch_key}")


def replace_batches(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to the partitions that their ``batch_key`` names, instead of what these hold."""
    table = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_key")
    table.parquet(path)


def truncate_table(spark: SparkSession, path: str, schema: str) -> None:
    """Empty a table, keeping it in place with its schema."""
    empty = spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
    empty.partitionBy("batch_key").parquet(path)


def stamp_raw(rows: DataFrame, load_time: F.Column | None = None) -> DataFrame:
    """Raw-table columns in order, with the load time defaulting to now."""
    default = load_time if load_time is not None else F.current_timestamp()
    stamped = rows.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), default))
    return stamped.select(*RAW_COLUMNS)


def stamp_sessions(rows: DataFrame, origin: str) -> DataFrame:
    """Session-table columns in order, with the origin and the write time."""
    return rows.withColumn("loaded_at", F.current_timestamp()).withColumn("origin", F.lit(origin)).select(
        *SESSION_COLUMNS
    )
