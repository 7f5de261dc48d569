"""Whole jobs that read source files or the topic and write tables.

Every job takes its inputs and outputs as paths.  Nothing passes through the
driver except counts.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from navstream.operators import messages as M
from navstream.operators import navigation as nav
from navstream.operators import parsing as P
from navstream.operators import profiling as prof
from navstream.sources import warehouse as W
from navstream.sources.dumps import scan_lines, scan_texts
from navstream.sources.edges import load_edges
from navstream.sources.topic import Start, read_topic, write_topic

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("report", "rank", "prev", "curr", "type", "n")


def navigation_report(spark: SparkSession, source: str, table_root: str, report_root: str) -> DataFrame:
    """Top entries, transitions, exits and the default funnel of one edge source, as one result.

    The edges are loaded once per source (see ``load_edges``).  Each report
    and the edge summary are written as their own tables under
    ``report_root``; the result is the four reports read back.
    """
    edges = load_edges(spark, source, table_root)
    null = F.lit(None).cast("string")
    parts = {
        "entry": nav.top_entries(edges).select(
            F.lit("entry").alias("report"), "rank", null.alias("prev"), "curr", null.alias("type"), "n"
        ),
        "transition": nav.top_transitions(edges).select(F.lit("transition").alias("report"), "rank", "prev", "curr", "type", "n"),
        "exit": nav.top_dropoffs(edges).select(
            F.lit("exit").alias("report"), "rank", "prev", F.lit(nav.EXIT_MARKER).alias("curr"), null.alias("type"), "n"
        ),
        "funnel": nav.default_funnel(edges).select(
            F.lit("funnel").alias("report"),
            F.col("step").alias("rank"),
            F.col("from_page").alias("prev"),
            F.col("to_page").alias("curr"),
            null.alias("type"),
            F.col("transitions").alias("n"),
        ),
    }
    for name, frame in parts.items():
        frame.write.mode("overwrite").parquet(os.path.join(report_root, name))
    nav.edge_summary(edges).write.mode("overwrite").parquet(os.path.join(report_root, "summary"))
    written = [spark.read.parquet(os.path.join(report_root, name)) for name in parts]
    result = written[0]
    for frame in written[1:]:
        result = result.unionByName(frame)
    return result.select(*REPORT_COLUMNS)


def stage_dump_files(
    spark: SparkSession, dump_path: str, raw_table: str, load_time: dt.datetime | None = None
) -> DataFrame:
    """Append every accepted record of the dump files to the raw table; return the rows appended.

    Blank and rejected lines are skipped.  All rows of one load share one
    ``ingested_at``; loading the same files again appends them again.
    """
    W.ensure_raw_table(spark, raw_table)
    when = load_time or dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(when).cast("timestamp")
    records = P.accepted_records(scan_lines(spark, dump_path), numbered=True)
    rows = records.select(
        "raw",
        "source_file",
        "line_number",
        stamp.alias("ingested_at"),
        F.lit(None).cast("int").alias("source_partition"),
    )
    W.append_batch(W.stamp_raw(rows), raw_table, W.FILE_BATCH)
    table = W.read_raw_table(spark, raw_table)
    return table.filter((F.col("batch_key") == W.FILE_BATCH) & (F.col("ingested_at") == stamp)).select(*W.RAW_COLUMNS)


def profile_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """Per dump file, whole files with no cap, in one pass: records, key completeness, mean bytes."""
    return prof.profile_by_file(P.accepted_records(scan_texts(spark, dump_path)))


def publish_pageviews(
    spark: SparkSession, dump_path: str, topic_path: str | None = None, kafka: Mapping[str, str] | None = None
) -> int:
    """Parse dump files and publish every accepted record as a keyed message; return the number sent.

    The key is the record's page (or title) as UTF-8 bytes, the value the
    record as UTF-8 JSON.  Kafka writes wait for all in-sync replicas.
    """
    encoded = P.encode_messages(P.accepted_records(scan_texts(spark, dump_path)))
    messages = encoded.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if kafka is None:
        messages = messages.withColumn("topic", F.lit(os.path.basename(topic_path.rstrip("/"))))
    written = Observation()
    write_topic(messages.observe(written, F.count(F.lit(1)).alias("sent")), path=topic_path, kafka=kafka)
    sent = written.get["sent"]
    log.info("published %d messages", sent)
    return sent


def export_messages(
    spark: SparkSession,
    topic_path: str | None,
    out_path: str,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
) -> tuple[int, int]:
    """Export decodable messages as JSON lines (replacing earlier output); return (exported, skipped).

    Each line has ``partition``, ``offset``, ``timestamp`` in epoch
    milliseconds, ``key`` (written even when null) and the nested ``value``.
    Malformed messages are skipped and counted, never ending the run.
    """
    read, written = Observation(), Observation()
    messages = read_topic(spark, path=topic_path, kafka=kafka, start=start)
    rows = M.export_rows(messages.observe(read, F.count(F.lit(1)).alias("n"))).observe(written, F.count(F.lit(1)).alias("n"))
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(out_path)
    exported = written.get["n"]
    skipped = read.get["n"] - exported
    log.info("exported %d messages, skipped %d malformed", exported, skipped)
    return exported, skipped


def read_export(spark: SparkSession, out_path: str) -> DataFrame:
    """Read an export back with its fixed schema; the value stays semi-structured."""
    text = spark.read.text(out_path)
    parsed = text.select(F.parse_json("value").alias("j"))
    return parsed.select(
        F.variant_get("j", "$.partition", "int").alias("partition"),
        F.variant_get("j", "$.offset", "bigint").alias("offset"),
        F.variant_get("j", "$.timestamp", "bigint").alias("timestamp"),
        F.try_variant_get("j", "$.key", "string").alias("key"),
        F.try_variant_get("j", "$.value", "variant").alias("value"),
    )


def scan_messages(
    spark: SparkSession, topic_path: str | None, start: Start = "earliest", kafka: Mapping[str, str] | None = None
) -> DataFrame:
    """Bounded read of the topic from the chosen starting offsets to the end seen at the start."""
    return read_topic(spark, path=topic_path, kafka=kafka, start=start)


# DuckDB reference query for the navigation report, built from the four rankings' queries.
NAVIGATION_REPORT_SQL = f"""
SELECT 'entry' AS report, rank, CAST(NULL AS VARCHAR) AS prev, curr, CAST(NULL AS VARCHAR) AS type, n
FROM ({nav.TOP_ENTRIES_SQL})
UNION ALL
SELECT 'transition', rank, prev, curr, type, n FROM ({nav.TOP_TRANSITIONS_SQL})
UNION ALL
SELECT 'exit', rank, prev, 'other-other', CAST(NULL AS VARCHAR), n FROM ({nav.TOP_DROPOFFS_SQL})
UNION ALL
SELECT 'funnel', step, from_page, to_page, CAST(NULL AS VARCHAR), transitions FROM ({nav.DEFAULT_FUNNEL_SQL})
"""
