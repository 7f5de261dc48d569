"""The pageview topic as a source, in batch and as a stream.

A topic is either a Kafka topic (``kafka`` options such as
``kafka.bootstrap.servers`` and ``subscribe``) or a folder of Parquet files
in the Kafka envelope, which stands in for the topic where no broker is
reachable.  Both give ``key, value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP"
ENVELOPE = ("key", "value", "topic", "partition", "offset", "timestamp")

# Kafka's markers for the earliest and latest offset of a partition.
EARLIEST = -2
LATEST = -1

Start = str | Mapping[str, Mapping[int, int]]


def _kafka_offsets(start: Start) -> str:
    if isinstance(start, str):
        return start
    return json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in start.items()})


def _from_offsets(start: Start) -> Column:
    """Rows at or after the chosen starting offsets of a Parquet-backed topic."""
    if start == "earliest":
        return F.lit(True)
    if start == "latest":
        return F.lit(False)
    cond = F.lit(True)
    for topic, parts in start.items():
        for part, offset in parts.items():
            here = (F.col("topic") == topic) & (F.col("partition") == part)
            if offset == LATEST:
                cond = cond & ~here
            elif offset != EARLIEST:
                cond = cond & (~here | (F.col("offset") >= offset))
    return cond


def first_offsets(spark: SparkSession, path: str, start: Start, memo: str) -> Start:
    """The starting offsets of a stream of a Parquet-backed topic at its first run; "latest" stands for the topic's end then.

    They are kept in the folder ``memo``, as a broker's stream keeps its own in the checkpoint.  A restarted stream goes
    on from its checkpoint and misses nothing that arrived in between, whatever ``start`` it is given.
    """
    try:
        kept = spark.read.parquet(memo)
    except AnalysisException:
        if start == "latest":
            stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
            offsets = stored.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
        else:  # partitions that are not named start at their first message
            named = {} if start == "earliest" else start
            given = [(topic, part, offset) for topic, parts in named.items() for part, offset in parts.items()]
            offsets = spark.createDataFrame(given, "topic string, partition int, next bigint")
        offsets.coalesce(1).write.mode("overwrite").parquet(memo)
        kept = spark.read.parquet(memo)
    fixed: dict[str, dict[int, int]] = {}
    for row in kept.collect():  # one row per topic partition
        fixed.setdefault(row.topic, {})[row.partition] = row.next
    return fixed


def read_topic(
    spark: SparkSession, path: str | None = None, kafka: Mapping[str, str] | None = None, start: Start = "earliest"
) -> DataFrame:
    """A bounded read from the starting offsets to the end offsets seen when the read begins.

    ``start`` is ``"earliest"``, ``"latest"`` or committed offsets
    ``{topic: {partition: offset}}``.  Key and value bytes are unchanged.
    """
    if kafka is not None:
        reader = spark.read.format("kafka").options(**kafka)
        return (
            reader.option("startingOffsets", _kafka_offsets(start))
            .option("endingOffsets", "latest")
            .load()
            .select(*ENVELOPE)
        )
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).filter(_from_offsets(start)).select(*ENVELOPE)


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream; ``max_per_trigger`` caps messages (Kafka) or files (Parquet) per batch."""
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka).option("startingOffsets", _kafka_offsets(start))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*ENVELOPE)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(path).filter(_from_offsets(start)).select(*ENVELOPE)


def write_topic(messages: DataFrame, path: str | None = None, kafka: Mapping[str, str] | None = None) -> None:
    """Publish keyed messages (``key``, ``value`` bytes and optionally ``topic``).

    To Kafka, every record waits for acknowledgement from all in-sync
    replicas.  To a Parquet-backed topic, messages are appended with the
    partition, offset and time the topic would assign left null.
    """
    if kafka is not None:
        messages.select("key", "value", *([c for c in ("topic",) if c in messages.columns])).write.format(
            "kafka"
        ).options(**kafka).option("kafka.acks", "all").save()
        return
    messages.write.mode("append").parquet(path)


# DuckDB reference query: a read from the earliest offsets returns every message unchanged.
SCAN_MESSAGES_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_messages'
