"""The topic-to-raw-table bridge as a checkpointed stream.

Each micro-batch cuts what has arrived in every topic partition into load
batches of limited size.  It unwraps the messages whose payload is a JSON object
(once more for double-encoded payloads), writes each load batch to its own
``batch_key`` partition of the raw table, and records how many messages it
staged and skipped.  A retried micro-batch rewrites its partitions, and a restart
resumes from the checkpoint, so each message lands exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.operators.messages import unwrap_records
from navstream.operators.parsing import number_within
from navstream.sources import warehouse as W
from navstream.sources.topic import Start, stream_topic
from navstream.streaming.sessions import checkpoint_label



def topic_source(topic: Column) -> Column:
    """How the raw table names a topic as the source of a row."""
    return F.concat(F.lit("kafka:"), topic)


def stage_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Raw-table rows for messages carrying a JSON object: source ``kafka:<topic>``, offset, partition."""
    return unwrap_records(messages, *keep).select(
        F.col("record").alias("raw"),
        topic_source(F.col("topic")).alias("source_file"),
        F.col("offset").alias("line_number"),
        F.current_timestamp().alias("ingested_at"),
        F.col("partition").alias("source_partition"),
        *keep,
    )


def bridge_stats_table(raw_table: str) -> str:
    return raw_table.rstrip("/") + "_bridge_stats"


def stream_stage_raw(
    spark: SparkSession,
    raw_table: str,
    checkpoint: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    batch_size: int = 500,
    available_now: bool = True,
) -> None:
    """Drain the topic into the raw table in load batches of up to ``batch_size`` messages; the last ones may be smaller.

    Skipped messages (malformed or not objects) are counted per load batch in a stats table beside the raw table.  A load
    batch is at least one file: for a large topic, ask for larger ones.
    """
    W.ensure_raw_table(spark, raw_table)
    label = checkpoint_label(checkpoint)
    stats_table = bridge_stats_table(raw_table)
    messages = stream_topic(spark, topic_path, kafka, start, batch_size if kafka is not None else None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_within(batch, ["topic", "partition"], "offset", "number").withColumn(
            "batch_key",
            F.format_string(
                f"bridge-{label}-{batch_id:012d}-%s-%d-%06d",
                F.substring(F.md5("topic"), 1, 8),
                "partition",
                F.floor((F.col("number") - 1) / batch_size),
            ),
        )
        numbered = numbered.repartition("batch_key").persist()
        rows = stage_messages(numbered, "batch_key").persist()
        try:
            staged = rows.groupBy("batch_key").agg(F.count("*").alias("staged"))
            stats = numbered.groupBy("batch_key").agg(F.count("*").alias("messages")).join(staged, "batch_key", "left")
            stats = stats.select("messages", F.coalesce("staged", F.lit(0)).alias("staged"), "batch_key")
            stats = stats.withColumn("skipped", F.col("messages") - F.col("staged"))
            W.replace_batches(rows, raw_table)
            # one partition for all load batches of a micro-batch, which are a row each
            stats.write.mode("overwrite").parquet(f"{stats_table}/load={label}-{batch_id:012d}")
        finally:
            rows.unpersist()
            numbered.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
