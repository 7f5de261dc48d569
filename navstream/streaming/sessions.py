"""Live sessionization of the pageview topic into the session table.

The stream cleans topic events, drops rows behind a watermark, groups gap
sessions per project with Spark's session windows and appends each session
once it closes.  A retried micro-batch rewrites its rows instead of adding them
again, small batches are merged (see :mod:`navstream.streaming.merging`), and a
restart from the checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.functions.numbers import wide_sum
from navstream.functions.time import MICROS_PER_MINUTE, floor_to, plus_minutes
from navstream.operators.messages import clean_events
from navstream.operators.raw import seed_sessions
from navstream.operators.sessions import sessionize
from navstream.sources import warehouse as W
from navstream.sources.topic import EARLIEST, Start, first_offsets, read_topic, stream_topic
from navstream.streaming.merging import SLOTS, SessionWrites

STREAM_ORIGIN = "stream"


def checkpoint_label(checkpoint: str) -> str:
    """A short stable name for a checkpoint folder, used in batch partition names."""
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:12]


def session_stream(events: DataFrame, gap_minutes: int = 10, watermark_minutes: int = 15) -> DataFrame:
    """Closed gap sessions per project over a stream of cleaned events (append mode).

    A sum outside BIGINT is null.
    """
    sessions = (
        events.withWatermark("event_ts", f"{watermark_minutes} minutes")
        .groupBy(F.session_window("event_ts", f"{gap_minutes} minutes"), "project")
        .agg(
            F.count(F.lit(1)).alias("events"),
            wide_sum("views").alias("total_views"),
            wide_sum("bytes").alias("total_bytes"),
        )
    )
    return sessions.select(
        "project",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "events",
        F.col("total_views").try_cast("bigint").alias("total_views"),
        F.col("total_bytes").try_cast("bigint").alias("total_bytes"),
    )


def stream_sessions(
    spark: SparkSession,
    session_table: str,
    checkpoint: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    gap_minutes: int = 10,
    watermark_minutes: int = 15,
    max_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = SLOTS,
) -> None:
    """Run the session stream into ``session_table`` until the topic is drained (or forever).

    With ``available_now`` the query processes what the topic holds and
    stops; otherwise it keeps running as new messages arrive.  Sessions still
    open when input stops are not written.  ``start`` holds for the first run
    with this checkpoint; later runs go on where the one before stopped.  The
    sessions of every ``merge_every`` batches are merged into one partition.
    """
    W.ensure_session_table(spark, session_table)
    writes = SessionWrites(spark, session_table, checkpoint_label(checkpoint), merge_every)
    if kafka is None:
        start = first_offsets(spark, topic_path, start, f"{checkpoint.rstrip('/')}_start")
    events = clean_events(stream_topic(spark, topic_path, kafka, start, max_per_trigger))
    sessions = session_stream(events, gap_minutes, watermark_minutes)

    report = BatchReport(spark, session_table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report.write_new()
        rows = W.stamp_sessions(batch, STREAM_ORIGIN).persist()
        try:
            if not rows.isEmpty():
                writes.write(rows, batch_id)
        finally:
            rows.unpersist()

    writer = (
        sessions.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    report.query = writer.start()
    report.query.awaitTermination()
    report.write_new()


def repair_late_sessions(
    spark: SparkSession,
    session_table: str,
    checkpoint: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    start: Start = "earliest",
    gap_minutes: int = 10,
    watermark_minutes: int = 15,
) -> int:
    """Bring late events into the sessions they belong to, and return how many sessions that adds or changes.

    The stream drops events behind its watermark, and gives others a session beside one already written.  This
    computes its closed sessions again from all messages since its start, and puts them in place of those that differ.
    Sessions that were right keep their write time, and rows of other origin are left alone.  The stream must have
    stopped; it can go on from its checkpoint afterwards.  Takes the stream's own gap and watermark and, for a broker, its
    first offsets.
    """
    if kafka is None:
        start = first_offsets(spark, topic_path, start, f"{checkpoint.rstrip('/')}_start")
    events = clean_events(read_topic(spark, topic_path, kafka, start))
    watermark = events.agg(F.max("event_ts") - F.make_dt_interval(mins=F.lit(watermark_minutes))).first()[0]
    right = sessionize(events, gap_minutes).where(F.col("session_end") <= F.lit(watermark)).checkpoint()
    writes = SessionWrites(spark, session_table, checkpoint_label(checkpoint))
    written = writes.written()

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(and_, (a[name].eqNullSafe(b[name]) for name in right.columns))

    kept = written.join(right, same(written, right), "left_semi").checkpoint()
    missing = right.join(kept, same(right, kept), "left_anti").checkpoint()
    changed, (last, n_written) = missing.count(), written.agg(F.max("batch_id"), F.count("*")).first()
    if changed or kept.count() < n_written:
        last = max(writes.merged.up_to, 0 if last is None else last)
        added = W.stamp_sessions(missing, STREAM_ORIGIN).withColumn("batch_id", F.lit(last).cast("bigint"))
        writes.rewrite(kept.unionByName(added), last)
    return changed


class BatchReport:
    """What Spark says of each batch of a session stream, kept in a table beside the session table.

    Spark keeps the figures of recent batches only, so each batch writes those of the batches before it.
    """

    def __init__(self, spark: SparkSession, session_table: str):
        self.spark, self.table = spark, batch_report_table(session_table)
        self.query = None
        self.last = -1

    def write_new(self) -> None:
        found = {}
        for progress in self.query.recentProgress if self.query else ():
            if progress.batchId > self.last:
                dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
                earlier = found.get(progress.batchId, (0, 0, 0, None))
                found[progress.batchId] = (
                    progress.batchId,
                    max(earlier[1], progress.numInputRows),
                    max(earlier[2], dropped),
                    progress.eventTime.get("watermark"),
                )
        if found:
            self.last = max(found)
            rows = self.spark.createDataFrame(list(found.values()), "batch_id long, messages long, dropped_rows long, at string")
            rows = rows.withColumn("watermark", F.to_timestamp("at")).drop("at")
            rows.coalesce(1).write.mode("append").parquet(self.table)


def batch_report_table(session_table: str) -> str:
    return session_table.rstrip("/") + "_batches"


def read_batch_report(spark: SparkSession, session_table: str) -> DataFrame:
    """Per batch of the session stream: messages read, rows dropped as late, and the watermark they were late for.

    Figures are Spark's own.  It counts rows as they reach the sessions: events of one project with the same time
    that were read by one task are one row.
    """
    try:
        return spark.read.parquet(batch_report_table(session_table))
    except AnalysisException:
        return spark.createDataFrame([], "batch_id long, messages long, dropped_rows long, watermark timestamp")


def replace_seed_rows(spark: SparkSession, session_table: str, raw_table: DataFrame, gap_minutes: int = 10) -> None:
    """Replace the seed backfill in the session table with a fresh one from the raw table.

    Streamed rows, older rows without an origin and duplicates stay as they are.  Seed rows that lie in
    another partition than their own, as in a table that was copied, are taken out of it.
    """
    W.ensure_session_table(spark, session_table)
    stored = W.read_session_table(spark, session_table)
    is_seed = F.coalesce(F.col("origin") == W.SEED_BATCH, F.lit(False))
    mixed = stored.where(is_seed & (F.col("batch_key") != W.SEED_BATCH)).select("batch_key").distinct()
    for row in mixed.collect():  # one for each load that mixed them
        kept = stored.where((F.col("batch_key") == row.batch_key) & ~is_seed).drop("batch_key").checkpoint()
        W.replace_batch(kept, session_table, row.batch_key)
    seeded = W.stamp_sessions(seed_sessions(raw_table, gap_minutes).drop("origin"), "seed")
    W.replace_batch(seeded, session_table, W.SEED_BATCH)


def adopt_sessions(spark: SparkSession, sessions: DataFrame, session_table: str, gap_minutes: int = 10) -> None:
    """Move sessions that were written without an origin into ``session_table``, so that reseeding finds its rows.

    A backfilled row starts on a whole minute and ends exactly one gap later; all others are the stream's.
    """
    W.ensure_session_table(spark, session_table)
    start = F.col("session_start")
    whole_minute = floor_to(start, MICROS_PER_MINUTE) == start
    seeded = whole_minute & (F.col("session_end") == plus_minutes(start, gap_minutes))
    marked = sessions.withColumn("origin", F.when(seeded, W.SEED_BATCH).otherwise(STREAM_ORIGIN)).select(*W.SESSION_COLUMNS)
    for origin, batch in ((W.SEED_BATCH, W.SEED_BATCH), (STREAM_ORIGIN, "adopted")):
        W.append_batch(marked.where(F.col("origin") == origin), session_table, batch)


def backfill_then_stream(
    spark: SparkSession,
    raw_table: str,
    session_table: str,
    checkpoint_root: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    truncate: bool = True,
    seed: bool = True,
    start: Start = "earliest",
    gap_minutes: int = 10,
    watermark_minutes: int = 15,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> str:
    """The whole session job: prepare the tables, optionally empty and seed, then stream.

    Emptying the session table also starts the stream from a fresh
    checkpoint folder under ``checkpoint_root``, so messages consumed before
    the truncate are read again, from ``start``.  Returns the checkpoint folder used.
    """
    W.ensure_tables(spark, raw_table, session_table)
    generation = _latest_generation(spark, checkpoint_root)
    if truncate:
        W.truncate_sessions(spark, session_table)
        generation += 1
    checkpoint = f"{checkpoint_root.rstrip('/')}/gen-{generation:06d}"
    if seed:
        replace_seed_rows(spark, session_table, W.read_raw_table(spark, raw_table), gap_minutes)
    stream_sessions(
        spark,
        session_table,
        checkpoint,
        topic_path=topic_path,
        kafka=kafka,
        start=start,
        gap_minutes=gap_minutes,
        watermark_minutes=watermark_minutes,
        max_per_trigger=max_per_trigger,
        available_now=available_now,
    )
    return checkpoint


def offsets_after_loads(raw_rows: DataFrame, partitions: int = 0) -> dict[str, dict[int, int]]:
    """For each topic in the raw table, the offset after the last one loaded from each partition.

    Rows without a partition say nothing of where a load ended.  Partitions that have no other rows start at their first
    message.  A broker wants to be told so: for one, give the number of ``partitions`` of the topic.
    """
    loaded = raw_rows.where(F.col("source_file").startswith("kafka:") & F.col("source_partition").isNotNull())
    topic = F.substring("source_file", len("kafka:") + 1, 1 << 30).alias("topic")
    ends = loaded.groupBy(topic, "source_partition").agg((F.max("line_number") + 1).alias("next"))
    found: dict[str, dict[int, int]] = {}
    for row in ends.collect():  # one row per topic partition
        found.setdefault(row.topic, dict.fromkeys(range(partitions), EARLIEST))[row.source_partition] = row.next
    return found


def resume_after_backfill(
    spark: SparkSession,
    raw_table: str,
    session_table: str,
    checkpoint_root: str,
    topic_path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    partitions: int = 0,
    **options: int | bool | None,
) -> str:
    """The whole session job without counting loaded messages twice.

    Seeds the emptied session table from the raw table, then streams each topic partition from just after its last loaded
    message.  Takes the other ``options`` of :func:`backfill_then_stream`.  No load may run before the stream has started.
    After a stop, :func:`stream_sessions` with the returned checkpoint goes on where this stream ended, whatever
    was loaded into the raw table since.
    """
    W.ensure_raw_table(spark, raw_table)
    start = offsets_after_loads(W.read_raw_table(spark, raw_table), partitions)
    return backfill_then_stream(
        spark, raw_table, session_table, checkpoint_root, topic_path, kafka, start=start or "earliest", **options
    )


def _latest_generation(spark: SparkSession, checkpoint_root: str) -> int:
    """The highest checkpoint generation already under ``checkpoint_root`` (0 when there is none)."""
    try:
        names = spark.read.format("binaryFile").load(f"{checkpoint_root.rstrip('/')}/gen-*/metadata")
        paths = names.select(F.regexp_extract("path", r"gen-(\d+)/metadata$", 1).cast("int").alias("g"))
        top = paths.agg(F.max("g")).first()[0]
    except AnalysisException:
        return 0
    return top or 0
