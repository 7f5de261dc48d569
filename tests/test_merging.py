"""Merging the session stream's batches: few files, nothing lost or repeated, whatever stops in between."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from navstream.sources import warehouse as W
from navstream.streaming import merging
from navstream.streaming.merging import SLOTS, SessionWrites

T0 = dt.datetime(2024, 1, 1)


def sessions(spark, batch_id, n=3):
    """Made-up sessions of one batch."""
    rows = [(f"p{batch_id}-{i}", T0, T0, 1, 1, 1, T0, "stream") for i in range(n)]
    return spark.createDataFrame(rows, W.SESSION_SCHEMA.rsplit(",", 1)[0]).coalesce(1)


def projects(spark, table):
    return sorted(row.project for row in W.read_session_table(spark, table).collect())


def named(*batches):
    return sorted(f"p{b}-{i}" for b in batches for i in range(3))


def files(table):
    return len(glob.glob(f"{table}*/**/*.parquet", recursive=True))


@pytest.fixture
def table(spark, scratch):
    path = os.path.join(scratch, "sessions")
    W.ensure_session_table(spark, path)
    return path


def test_files_do_not_grow_with_batches(spark, table):
    writes, counts = SessionWrites(spark, table, "a", merge_every=4), []
    for batch in range(36):
        if batch % 7 != 3:  # some batches close no session
            writes.write(sessions(spark, batch), batch)
        counts.append(files(table))
    assert projects(spark, table) == named(*(b for b in range(36) if b % 7 != 3))
    assert max(counts) <= SLOTS + 6


def test_retried_batches_add_nothing(spark, table):
    writes = SessionWrites(spark, table, "a", merge_every=2)
    for batch in (0, 1, 1, 2, 3, 3):
        writes.write(sessions(spark, batch), batch)
    assert projects(spark, table) == named(0, 1, 2, 3)
    writes.merge(3)
    again = SessionWrites(spark, table, "a")  # after a restart
    again.write(sessions(spark, 3), 3)
    again.write(sessions(spark, 4), 4)
    SessionWrites(spark, table, "b").write(sessions(spark, 5), 0)  # another stream into the same table
    assert projects(spark, table) == named(0, 1, 2, 3, 4, 5)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_merge_loses_and_repeats_nothing(spark, table, monkeypatch, stop_at):
    writes = SessionWrites(spark, table, "a")
    for batch in range(3):
        writes.write(sessions(spark, batch), batch)
    writes.merge(1)
    replace, calls = W.replace_batch, []

    def stop(rows, path, batch):
        calls.append(batch)
        if len(calls) == stop_at:
            if stop_at == 1:  # half of the merged sessions are there
                replace(rows.limit(4), path, batch)
            raise RuntimeError("stopped")
        replace(rows, path, batch)

    monkeypatch.setattr(W, "replace_batch", stop)
    with pytest.raises(RuntimeError):
        writes.merge(2)
    monkeypatch.undo()
    assert projects(spark, table) == named(0, 1, 2)
    again = SessionWrites(spark, table, "a", merge_every=1)
    again.write(sessions(spark, 3), 3)
    again.write(sessions(spark, 4), 4)
    assert projects(spark, table) == named(0, 1, 2, 3, 4)


def test_large_partitions_are_left_alone(spark, table, monkeypatch):
    monkeypatch.setattr(merging, "FULL_SESSIONS", 10)
    writes = SessionWrites(spark, table, "a", merge_every=1)
    for batch in range(14):
        writes.write(sessions(spark, batch), batch)
    assert projects(spark, table) == named(*range(14))
    assert len(writes.merged.live) == 4
