"""Reading the project's stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy: filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "nav_edges",
    "dump_lines",
    "topic_messages",
    "staged_pageviews",
    "session_metrics",
    "funnels",
    "events",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_glob(folder: str, name: str) -> str:
    """A path pattern that matches the table whether it is stored as one file or as a folder.

    File-stream sources need a folder or a pattern, never a single file.
    """
    return os.path.join(folder, f"{name}.parquet*")
