"""The navigation edge file: headerless, tab-separated, usually gzip-compressed.

Fields are ``prev, curr, type, n``.  Titles are literal text: no quoting, no
null markers (``NaN``, ``null``, ``NA`` stay titles); only an empty field
is null.  A count that is not an integer fails the whole read.

:func:`load_edges` keeps one Parquet copy of the edges per source, so later
reads of the same source skip the text parse.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "prev STRING, curr STRING, type STRING, n BIGINT"
#: The least that a filtered read can skip.
ROW_GROUP_BYTES = 16 << 20


def scan_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge file (or folder of them) with the fixed schema; bad counts raise on read."""
    return (
        spark.read.schema(EDGE_SCHEMA)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("nanValue", "\u0000NaN-disabled\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .option("lineSep", "\n")
        .csv(path)
    )


def edge_table_path(table_root: str, source: str) -> str:
    """The folder that holds the materialized edges of one source; distinct sources never share it."""
    digest = hashlib.sha256(source.encode("utf-8")).hexdigest()[:24]
    return os.path.join(table_root, f"edges-{digest}")


def _complete(spark: SparkSession, folder: str) -> bool:
    """True when a finished write left its ``_SUCCESS`` marker in ``folder``."""
    try:
        spark.read.text(os.path.join(folder, "_SUCCESS")).schema
    except AnalysisException:
        return False
    return True


def load_edges(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """The edges of ``source``, parsed once and kept as a Parquet table under ``table_root``.

    The first read parses the text and writes the table; a failed parse
    raises and leaves no finished table (no ``_SUCCESS`` marker), so a later
    read parses again.  Later reads of the same source read the table.  It is
    sorted by page pair, so a read of a few referring pages skips most of it.
    """
    folder = edge_table_path(table_root, source)
    if not _complete(spark, folder):
        by_pair = scan_edges(spark, source).repartitionByRange("prev", "curr").sortWithinPartitions("prev", "curr")
        by_pair.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return spark.read.schema(EDGE_SCHEMA).parquet(folder)


# DuckDB reference query: loading an edge file gives back exactly the edge rows.
LOAD_EDGES_SQL = "SELECT prev, curr, type, n FROM nav_edges"
