"""Streaming and table-writing jobs over the tables stored in a folder.

Each job runs in a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``): its checkpoints and the tables it writes live
there, and the result is what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from navstream.plans import loads, upkeep
from navstream.sources import warehouse as W
from navstream.sources.tables import read_table, table_glob, table_path
from navstream.sources.workspace import new_run_folder
from navstream.streaming import bridge, counts, ranking
from navstream.streaming import sessions as live


def scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    return loads.scan_messages(spark, table_path(folder, "topic_messages"))


def export_messages(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(new_run_folder(spark, "export"), "messages")
    loads.export_messages(spark, table_path(folder, "topic_messages"), out)
    return loads.read_export(spark, out)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "sessions")
    table = os.path.join(run, "session_table")
    live.stream_sessions(spark, table, os.path.join(run, "checkpoint"), topic_path=table_glob(folder, "topic_messages"))
    return W.read_session_table(spark, table).select(*W.SESSION_COLUMNS)


def stream_stage_raw(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "bridge")
    table = os.path.join(run, "raw_table")
    bridge.stream_stage_raw(spark, table, os.path.join(run, "checkpoint"), topic_path=table_glob(folder, "topic_messages"))
    return W.read_raw_table(spark, table).select(*W.RAW_COLUMNS)


def stream_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "counts")
    table = os.path.join(run, "counts")
    counts.stream_message_counts(spark, table, os.path.join(run, "checkpoint"), topic_path=table_glob(folder, "topic_messages"))
    return spark.read.parquet(table)


def live_page_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed pages of each complete hour of the stored topic."""
    run = new_run_folder(spark, "ranking")
    table = os.path.join(run, "ranking")
    ranking.stream_page_ranking(spark, table, os.path.join(run, "checkpoint"), topic_path=table_glob(folder, "topic_messages"))
    return ranking.read_page_ranking(spark, table)


def adopt_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Take over the stored sessions as if they had been written without an origin."""
    table = os.path.join(new_run_folder(spark, "adopt"), "session_table")
    live.adopt_sessions(spark, read_table(spark, folder, "session_metrics").drop("origin"), table)
    return W.read_session_table(spark, table).select(*W.SESSION_COLUMNS)


def backfill_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "backfill")
    table = os.path.join(run, "session_table")
    live.backfill_then_stream(
        spark,
        raw_table=table_path(folder, "staged_pageviews"),
        session_table=table,
        checkpoint_root=os.path.join(run, "checkpoints"),
        topic_path=table_glob(folder, "topic_messages"),
    )
    return W.read_session_table(spark, table).select(*W.SESSION_COLUMNS)


def resume_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Seed sessions from the stored raw table, and stream only the messages that it does not hold yet."""
    run = new_run_folder(spark, "resume")
    table = os.path.join(run, "session_table")
    live.resume_after_backfill(
        spark,
        raw_table=table_path(folder, "staged_pageviews"),
        session_table=table,
        checkpoint_root=os.path.join(run, "checkpoints"),
        topic_path=table_glob(folder, "topic_messages"),
    )
    return W.read_session_table(spark, table).select(*W.SESSION_COLUMNS)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic's messages that the raw table can't take."""
    table = os.path.join(new_run_folder(spark, "quarantine"), "messages")
    return upkeep.quarantine_messages(spark, table, topic_path=table_path(folder, "topic_messages"))
