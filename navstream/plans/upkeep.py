"""Repairs of the raw table: messages that were never loaded or can't be, and records that were loaded more than once.

No two of these jobs, or a load, may write to one table at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.operators.messages import skipped_messages
from navstream.operators.raw import POSITION, canonical_record
from navstream.sources import warehouse as W
from navstream.sources.topic import read_topic
from navstream.streaming.bridge import stage_messages, topic_source


def missed_messages(messages: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Messages whose partition and offset no raw row of their topic has; rows without a partition prove nothing."""
    loaded = raw_rows.where(F.col("source_file").startswith("kafka:") & F.col("source_partition").isNotNull())
    loaded = loaded.select("source_file", F.col("source_partition").alias("partition"), F.col("line_number").alias("offset"))
    found = messages.withColumn("source_file", topic_source(F.col("topic")))
    return found.join(loaded, ["source_file", "partition", "offset"], "left_anti").select(*messages.columns)


def load_missed_messages(
    spark: SparkSession, raw_table: str, topic_path: str | None = None, kafka: Mapping[str, str] | None = None
) -> DataFrame:
    """Append the topic's messages that the raw table lacks, and return the appended rows.

    Only missing messages are parsed.  As in other topic loads, a message without a JSON object is left out.  Rows that are
    already there stay as they are, and a second run appends nothing.
    """
    W.ensure_raw_table(spark, raw_table)
    batch = f"missed-{uuid.uuid4().hex}"
    missed = missed_messages(read_topic(spark, topic_path, kafka), W.read_raw_table(spark, raw_table))
    W.append_batch(W.stamp_raw(stage_messages(missed)), raw_table, batch)
    return W.read_raw_table(spark, raw_table).where(F.col("batch_key") == batch).select(*W.RAW_COLUMNS)


def quarantine_messages(
    spark: SparkSession, quarantine_table: str, topic_path: str | None = None, kafka: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep the topic's messages that the raw table can't take, with the reason, to be examined and sent again.

    Adds those that the quarantine table lacks, and returns the whole table.
    """
    columns = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, reason STRING"
    W.ensure_table(spark, quarantine_table, f"{columns}, batch_key STRING")
    kept = spark.read.schema(columns).parquet(quarantine_table)
    position = ["topic", "partition", "offset"]
    unseen = read_topic(spark, topic_path, kafka).join(kept.select(*position), position, "left_anti")
    W.append_batch(skipped_messages(unseen), quarantine_table, uuid.uuid4().hex)
    return spark.read.schema(columns).parquet(quarantine_table).drop("batch_key")


def compact_raw_table(spark: SparkSession, raw_table: str) -> int:
    """Keep each record of the raw table once, with its earliest load time; returns how many load batches it rewrote.

    Rows are one record when position and parsed content are equal.  Only batches that hold a repeated record are
    rewritten: their records first go to a new batch, and the old ones are emptied when it is complete.  A run that is
    stopped in between leaves records twice, never none, and the next run goes on from there.  Without repeated records
    nothing is written.
    """
    rows = canonical_record(W.read_raw_table(spark, raw_table))
    record = [*POSITION, "content"]
    copies = rows.groupBy(*record).agg(F.count("*").alias("copies"), F.collect_set("batch_key").alias("batches"))
    repeated = copies.where("copies > 1").select(F.explode("batches").alias("batch_key")).distinct()
    batches = sorted(row.batch_key for row in repeated.collect())  # one for each load that holds a copy
    if not batches:
        return 0
    kept = rows.where(F.col("batch_key").isin(batches)).groupBy(*record)
    kept = kept.agg(F.first("raw").alias("raw"), F.min("ingested_at").alias("ingested_at")).select(*W.RAW_COLUMNS)
    W.append_batch(kept, raw_table, f"compacted-{uuid.uuid4().hex}")
    empty = spark.createDataFrame([], W.read_raw_table(spark, raw_table).select(*W.RAW_COLUMNS).schema)
    for batch in batches:
        W.replace_batch(empty, raw_table, batch)
    return len(batches)
