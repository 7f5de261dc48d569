"""Repairs of a raw table that was loaded twice in part and misses some messages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from navstream.plans import upkeep
from navstream.sources import warehouse as W
from navstream.sources.topic import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def load(spark, table, batch, rows):
    """One load of made-up rows: (record as JSON text, source, line, minute, partition)."""
    made = [(raw, source, line, T0 + dt.timedelta(minutes=minute), part) for raw, source, line, minute, part in rows]
    text = spark.createDataFrame(made, "raw string, source_file string, line_number bigint, ingested_at timestamp, source_partition int")
    W.append_batch(text.withColumn("raw", F.parse_json("raw")), table, batch)


def contents(rows):
    """Content, position and minute of loading of raw rows; the order of keys doesn't show."""
    columns = [F.to_json("raw").alias("raw"), "source_file", "line_number", "ingested_at", "source_partition"]
    found = (
        (json.dumps(json.loads(r.raw), sort_keys=True), r.source_file, r.line_number, (r.ingested_at - T0).seconds // 60, r.source_partition)
        for r in rows.select(*columns).collect()
    )
    return sorted(found, key=str)


FIRST = [('{"a": 1, "b": "X"}', "f", 1, 5, None), ('{"a": 2}', "f", 2, 5, None)]
AGAIN = [('{"b":"X","a":1}', "f", 1, 9, None), ('{"a":3}', "f", 2, 9, None), ('{"a":1,"b":"x"}', "f", 1, 9, None)]
OTHER = [("[1]", "kafka:t", 1, 7, 0), ("[1]", "kafka:t", 1, 7, 1), ("[1]", "kafka:t", 1, 7, None)]
EXACT = [('"s"', "g", 4, 3, None)] * 3
ONCE = sorted(
    [
        ('{"a": 1, "b": "X"}', "f", 1, 5, None),
        ('{"a": 1, "b": "x"}', "f", 1, 9, None),
        ('{"a": 2}', "f", 2, 5, None),
        ('{"a": 3}', "f", 2, 9, None),
        ('"s"', "g", 4, 3, None),
        *OTHER,
    ],
    key=str,
)


def whole_table(spark, scratch):
    table = os.path.join(scratch, "raw")
    W.ensure_raw_table(spark, table)
    for batch, rows in (("file", FIRST), ("late", AGAIN), ("bridge", OTHER), ("exact", EXACT)):
        load(spark, table, batch, rows)
    return table


def test_records_count_once(spark, scratch):
    table = whole_table(spark, scratch)
    assert upkeep.compact_raw_table(spark, table) == 3
    found = W.read_raw_table(spark, table)
    assert contents(found) == ONCE
    assert {row.batch_key for row in found.where("source_file = 'kafka:t'").collect()} == {"bridge"}
    files = sorted(found.inputFiles())
    assert upkeep.compact_raw_table(spark, table) == 0
    assert sorted(W.read_raw_table(spark, table).inputFiles()) == files


def test_a_stopped_run_loses_nothing(spark, scratch, monkeypatch):
    table = whole_table(spark, scratch)
    replace, emptied = W.replace_batch, []

    def stop_at_second(rows, path, batch):
        emptied.append(batch)
        if len(emptied) == 2:
            raise RuntimeError("stopped")
        replace(rows, path, batch)

    monkeypatch.setattr(W, "replace_batch", stop_at_second)
    with pytest.raises(RuntimeError):
        upkeep.compact_raw_table(spark, table)
    assert set(ONCE) <= set(contents(W.read_raw_table(spark, table)))
    monkeypatch.undo()
    upkeep.compact_raw_table(spark, table)
    assert contents(W.read_raw_table(spark, table)) == ONCE


def test_missed_messages_are_loaded_once(spark, scratch):
    table, topic = os.path.join(scratch, "raw"), os.path.join(scratch, "topic")
    W.ensure_raw_table(spark, table)
    load(spark, table, "bridge", [('{"p":0}', "kafka:t", 0, 1, 0), ('{"p":1}', "kafka:t", 1, 1, None), ('{"x":1}', "kafka:u", 2, 1, 0)])
    values = [b'{"p":"0"}', b'{"p":"1"}', b'{"p":"2"}', b"[1]", b"broken", b'"{\\"p\\":5}"']  # made up, two of them not records
    rows = [(None, value, "t", part, i, T0) for part in (0, 1) for i, value in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(topic)
    before = contents(W.read_raw_table(spark, table))
    loaded = upkeep.load_missed_messages(spark, table, topic_path=topic).collect()
    found = sorted((r.source_file, r.source_partition, r.line_number) for r in loaded)
    assert found == [("kafka:t", 0, i) for i in (1, 2, 5)] + [("kafka:t", 1, i) for i in (0, 1, 2, 5)]
    after = contents(W.read_raw_table(spark, table))
    assert len(after) == len(before) + 7 and set(before) <= set(after)
    assert upkeep.load_missed_messages(spark, table, topic_path=topic).count() == 0
    assert contents(W.read_raw_table(spark, table)) == after


def test_messages_without_a_record_are_kept_apart(spark, scratch):
    table, topic = os.path.join(scratch, "quarantine"), os.path.join(scratch, "topic")
    values = {b'{"p":1}': None, None: "empty", b"": "empty", b"{": "malformed", b"\xff": "malformed", b"[1]": "not_object", b'"x"': "not_object"}
    rows = [(b"k", value, "t", 0, i, T0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(topic)
    for _ in range(2):
        found = upkeep.quarantine_messages(spark, table, topic_path=topic).collect()
        assert {(r.offset, r.value, r.reason) for r in found} == {(i, v, why) for i, (v, why) in enumerate(values.items()) if why}
        assert len(found) == 6
