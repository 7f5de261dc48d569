"""Streaming jobs on made-up topic files: lateness, restarts, retries, and stream equal to batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from table_checks import rows_of
from navstream.operators import messages as M
from navstream.operators import sessions as S
from navstream.sources import warehouse as W
from navstream.sources.tables import read_table, table_glob
from navstream.sources.topic import ENVELOPE_SCHEMA
from navstream.streaming import bridge, counts
from navstream.streaming import sessions as live

T0 = dt.datetime(2024, 1, 1, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def write_batch_file(spark, topic_dir, events, start_offset):
    """Append one Parquet file of made-up pageview messages to a topic folder."""
    rows = []
    for i, (project, minute) in enumerate(events):
        value = json.dumps({"project": project, "page": "P", "views": 1, "bytes": 10}).encode()
        rows.append((b"P", value, "pv", 0, start_offset + i, at(minute)))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic_dir)
    time.sleep(1.1)


# The timeline of micro-batches: (project, minute) per message.
TIMELINE = [
    [("en", 0), ("en", 10), ("de", 5), ("en", 21)],
    [("en", 60)],
    [("fr", 60)],
    [("en", 2), ("de", 40)],
]


def test_session_stream_lateness_and_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    table = os.path.join(scratch, "sessions")
    ckpt = os.path.join(scratch, "ckpt")
    offset = 0
    for events in TIMELINE:
        write_batch_file(spark, topic, events, offset)
        offset += len(events)
    live.stream_sessions(spark, table, ckpt, topic_path=topic, max_per_trigger=1)
    # A restart with one more file: the closing event moves the watermark past every session.
    write_batch_file(spark, topic, [("zz", 180)], offset)
    live.stream_sessions(spark, table, ckpt, topic_path=topic, max_per_trigger=1)
    got = rows_of(W.read_session_table(spark, table).select("project", "session_start", "session_end", "events", "origin"))
    assert got == [
        ("de", at(5), at(15), 1, "stream"),
        ("de", at(40), at(50), 1, "stream"),
        ("en", at(0), at(20), 2, "stream"),
        ("en", at(21), at(31), 1, "stream"),
        ("en", at(60), at(70), 1, "stream"),
        ("fr", at(60), at(70), 1, "stream"),
    ]
    report = live.read_batch_report(spark, table)
    assert rows_of(report.where("dropped_rows > 0").select("dropped_rows", "watermark")) == [(1, at(45))]


def test_late_events_are_brought_into_their_sessions(spark, scratch):
    topic, table, ckpt = (os.path.join(scratch, name) for name in ("topic", "sessions", "ckpt"))
    for i, events in enumerate([*TIMELINE, [("zz", 180)]]):
        write_batch_file(spark, topic, events, 10 * i)
    live.stream_sessions(spark, table, ckpt, topic_path=topic, max_per_trigger=1)
    seed = W.read_session_table(spark, table).drop("batch_key").limit(1).withColumn("origin", F.lit("seed")).checkpoint()
    W.replace_batch(seed, table, W.SEED_BATCH)
    before = {tuple(row) for row in W.read_session_table(spark, table).drop("batch_key").collect()}
    assert live.repair_late_sessions(spark, table, ckpt, topic_path=topic) == 1
    after = {tuple(row) for row in W.read_session_table(spark, table).drop("batch_key").collect()}
    (wrong,), (right,) = before - after, after - before
    assert (wrong[:4], right[:4]) == (("en", at(0), at(20), 2), ("en", at(0), at(20), 3))
    assert live.repair_late_sessions(spark, table, ckpt, topic_path=topic) == 0
    assert {tuple(row) for row in W.read_session_table(spark, table).drop("batch_key").collect()} == after
    write_batch_file(spark, topic, [("aa", 400)], 90)
    live.stream_sessions(spark, table, ckpt, topic_path=topic)
    assert {row.project for row in W.read_session_table(spark, table).collect()} == {"en", "de", "fr", "zz"}


def test_retried_batch_replaces_its_rows(spark, scratch):
    table = os.path.join(scratch, "sessions")
    W.ensure_session_table(spark, table)
    rows = spark.createDataFrame(
        [("en", at(0), at(10), 1, 1, 1)], "project string, session_start timestamp, session_end timestamp, events bigint, total_views bigint, total_bytes bigint"
    )
    stamped = W.stamp_sessions(rows, "stream")
    for _ in range(2):
        W.replace_batch(stamped, table, "stream-x-000000000007")
    W.replace_batch(stamped, table, "stream-x-000000000008")
    assert W.read_session_table(spark, table).count() == 2


def test_stream_equals_batch_after_final_watermark(spark, sf001, scratch):
    table = os.path.join(scratch, "sessions")
    live.stream_sessions(spark, table, os.path.join(scratch, "ckpt"), topic_path=table_glob(sf001, "topic_messages"))
    events = M.clean_events(read_table(spark, sf001, "topic_messages"))
    last = events.agg(F.max("event_ts")).first()[0]
    expected = S.sessionize(events).filter(F.col("session_end") <= F.lit(last - dt.timedelta(minutes=15)))
    got = W.read_session_table(spark, table).select(*S.SESSION_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_bridge_lands_each_message_once_across_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    raw = os.path.join(scratch, "raw")
    ckpt = os.path.join(scratch, "ckpt")
    write_batch_file(spark, topic, [("en", 0), ("de", 1)], 0)
    # A made-up malformed message and a double-encoded one.
    extra = [(None, b"not json", "pv", 1, 0, at(2)), (None, json.dumps(json.dumps({"project": "fr"})).encode(), "pv", 1, 1, at(3))]
    spark.createDataFrame(extra, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    bridge.stream_stage_raw(spark, raw, ckpt, topic_path=topic)
    write_batch_file(spark, topic, [("nl", 4)], 2)
    bridge.stream_stage_raw(spark, raw, ckpt, topic_path=topic)
    bridge.stream_stage_raw(spark, raw, ckpt, topic_path=topic)
    staged = W.read_raw_table(spark, raw).selectExpr("source_file", "source_partition", "line_number", "to_json(raw) AS raw")
    got = rows_of(staged)
    assert [r[:3] for r in got] == [("kafka:pv", 0, 0), ("kafka:pv", 0, 1), ("kafka:pv", 0, 2), ("kafka:pv", 1, 1)]
    assert json.loads(got[-1][3]) == {"project": "fr"}
    stats = spark.read.parquet(bridge.bridge_stats_table(raw)).agg(F.sum("messages"), F.sum("skipped")).first()
    assert tuple(stats) == (5, 1)


def test_bridge_limits_its_batches(spark, scratch):
    topic, raw, ckpt = (os.path.join(scratch, name) for name in ("topic", "raw", "ckpt"))
    write_batch_file(spark, topic, [("en", i / 60) for i in range(23)], 100)
    write_batch_file(spark, topic, [("en", i / 60) for i in range(11)], 300)
    for _ in range(2):
        bridge.stream_stage_raw(spark, raw, ckpt, topic_path=topic, batch_size=5)
    assert sorted(row.messages for row in spark.read.parquet(bridge.bridge_stats_table(raw)).collect()) == [4, 5, 5, 5, 5, 5, 5]
    by_batch = W.read_raw_table(spark, raw).groupBy("batch_key").agg(F.count("*"), F.max("line_number") - F.min("line_number"))
    assert max(row[1] for row in by_batch.collect()) == 5 and W.read_raw_table(spark, raw).count() == 34


def test_bridge_counts_of_one_run_are_stored_together(spark, scratch):
    topic, raw = os.path.join(scratch, "topic"), os.path.join(scratch, "raw")
    write_batch_file(spark, topic, [("en", i / 60) for i in range(23)], 100)
    bridge.stream_stage_raw(spark, raw, os.path.join(scratch, "ckpt"), topic_path=topic, batch_size=5)
    stats = spark.read.parquet(bridge.bridge_stats_table(raw))
    assert stats.count() == 5 and len({os.path.dirname(path) for path in stats.inputFiles()}) == 1


def test_running_counts_resume(spark, scratch):
    topic = os.path.join(scratch, "topic")
    table = os.path.join(scratch, "counts")
    ckpt = os.path.join(scratch, "ckpt")
    write_batch_file(spark, topic, [("en", 0), ("de", 1)], 0)
    counts.stream_message_counts(spark, table, ckpt, topic_path=topic)
    write_batch_file(spark, topic, [("en", 2)], 2)
    counts.stream_message_counts(spark, table, ckpt, topic_path=topic)
    assert rows_of(spark.read.parquet(table)) == [("pv", 0, 3)]


def test_backfill_truncate_starts_fresh(spark, scratch, sf001):
    raw = os.path.join(scratch, "raw")
    table = os.path.join(scratch, "sessions")
    root = os.path.join(scratch, "ckpts")
    topic = os.path.join(scratch, "topic")
    W.ensure_raw_table(spark, raw)
    write_batch_file(spark, topic, [("en", 0), ("en", 100)], 0)
    first = live.backfill_then_stream(spark, raw, table, root, topic_path=topic)
    second = live.backfill_then_stream(spark, raw, table, root, topic_path=topic)
    assert first != second
    got = rows_of(W.read_session_table(spark, table).select("project", "session_start", "events", "origin"))
    assert got == [("en", at(0), 1, "stream")]
