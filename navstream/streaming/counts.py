"""Running message counts per topic partition, kept up to date as the topic streams in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from navstream.operators.messages import message_counts
from navstream.sources.topic import Start, stream_topic


def stream_message_counts(
    spark: SparkSession,
    counts_table: str,
    checkpoint: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    available_now: bool = True,
) -> None:
    """Keep ``counts_table`` equal to the messages per (topic, partition) read so far.

    The counts live in the checkpointed state store, so a restart neither
    loses nor repeats a message; each batch rewrites the small result table.
    """
    counts = message_counts(stream_topic(spark, topic_path, kafka, start))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_table)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
