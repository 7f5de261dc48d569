"""Pageview dump files: text (usually gzip), one record per line.

:func:`scan_lines` gives ``(source_file, line_pos, line)`` with the 1-based
physical position of each line in its file, blank lines included, without
sorting a file in one task.  Each input split is read in order by one
task, so a row id taken at the scan is consecutive within the split; a
small table of per-split row counts turns it into a position in the file.

The source name is the file name, or, for a folder laid out as
``source_file=<name>/part-...``, the name carried by that folder level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _texts(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    text = spark.read.option("lineSep", "\n").text(path)
    if "source_file" in text.columns:
        return text, F.col("source_file")
    return text, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)


def scan_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the dump files under ``path`` with its file, in one plain scan."""
    text, source = _texts(spark, path)
    return text.select(source.alias("source_file"), F.col("value").alias("line"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the dump files under ``path`` with its file and position."""
    text, source = _texts(spark, path)
    rows = text.select(
        source.alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_file", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(offsets, ["_file", "_split"]).select(
        "source_file",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_pos"),
        "line",
    )
