"""A live ranking: the most viewed pages of each hour, written once the hour is complete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.functions.numbers import wide_sum
from navstream.functions.ranking import top_k_per_group
from navstream.operators.messages import CLEAN_EVENTS_SQL, clean_events
from navstream.sources import warehouse as W
from navstream.sources.topic import Start, stream_topic
from navstream.streaming.sessions import checkpoint_label

RANKING_SCHEMA = "hour TIMESTAMP, rank INT, page STRING, views BIGINT, events BIGINT"


def page_hours(events: DataFrame, watermark_minutes: int = 15) -> DataFrame:
    """Views and events of each page in each complete hour, over a stream of cleaned events (append mode).

    Events without a page have a group of their own: left out any earlier, they would not move the watermark.
    """
    hours = events.withWatermark("event_ts", f"{watermark_minutes} minutes").groupBy(F.window("event_ts", "1 hour"), "page")
    totals = hours.agg(wide_sum("views").alias("views"), F.count(F.lit(1)).alias("events"))
    return totals.select(F.col("window.start").alias("hour"), "page", "views", "events")


def stream_page_ranking(
    spark: SparkSession,
    ranking_table: str,
    checkpoint: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    k: int = 10,
    watermark_minutes: int = 15,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> None:
    """Append the ``k`` most viewed pages of every hour to ``ranking_table`` once the watermark has passed the hour.

    Ties go to the page that is first in byte order; views outside BIGINT rank by their sum and are null.  All pages
    of an hour leave the state in one micro-batch, which ranks them.  A retried batch replaces its own partition of
    the table and a restart goes on from the checkpoint, so each hour is written once.  Hours that are not complete
    when input stops stay in the checkpoint.
    """
    label = checkpoint_label(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_per_group(batch.where(F.col("page").isNotNull()), ["hour"], [F.desc("views"), F.asc("page")], k)
        rows = ranked.select("hour", "rank", "page", F.col("views").try_cast("bigint").alias("views"), "events")
        W.replace_batch(rows, ranking_table, f"ranking-{label}-{batch_id}")

    hours = page_hours(clean_events(stream_topic(spark, topic_path, kafka, start, max_per_trigger)), watermark_minutes)
    writer = hours.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def read_page_ranking(spark: SparkSession, ranking_table: str) -> DataFrame:
    """The ranking written so far; empty before the first batch."""
    try:
        return spark.read.schema(RANKING_SCHEMA).parquet(ranking_table).select("hour", "rank", "page", "views", "events")
    except AnalysisException:
        return spark.createDataFrame([], RANKING_SCHEMA)


#: The ten most viewed pages of each hour that ends 15 minutes or more before the last event.
HOURLY_RANKING_SQL = CLEAN_EVENTS_SQL + """
, events_kept AS (SELECT * FROM ev WHERE project IS NOT NULL), hours AS (
  SELECT date_trunc('hour', event_ts) AS hour, page, sum(views) AS views, count(*) AS events FROM events_kept GROUP BY ALL
)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY views DESC, page) AS rank, page, views, events
FROM hours WHERE page IS NOT NULL AND hour + INTERVAL 75 MINUTE <= (SELECT max(event_ts) FROM events_kept)
QUALIFY rank <= 10
"""
