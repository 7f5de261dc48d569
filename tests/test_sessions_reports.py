"""Sessions, raw-table operators and session reports: hand-made cases and DuckDB reference queries."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import duck, rows_of
from navstream.operators import messages as M
from navstream.operators import reports as Rep
from navstream.operators import sessions as S
from navstream.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 0, 0)


def events_df(spark, rows):
    data = [(p, T0 + dt.timedelta(minutes=m), v, b) for p, m, v, b in rows]
    return spark.createDataFrame(data, "project string, event_ts timestamp, views bigint, bytes bigint")


def test_sessions_merge_exactly_one_gap_apart(spark):
    ev = events_df(spark, [("en", 0, 1, 1), ("en", 10, 1, 1), ("en", 20, 1, 1), ("en", 31, 1, 1), ("de", 5, 2, 2)])
    got = rows_of(S.sessionize(ev))
    assert got == [
        ("de", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=15), 1, 2, 2),
        ("en", T0, T0 + dt.timedelta(minutes=30), 3, 3, 3),
        ("en", T0 + dt.timedelta(minutes=31), T0 + dt.timedelta(minutes=41), 1, 1, 1),
    ]


def test_sessions_within_one_slot_and_across_slots(spark):
    # 9.99 and 10.01 minutes land in different slots but are 0.02 minutes apart.
    ev = events_df(spark, [("a", 9.99, 1, 0), ("a", 10.01, 1, 0), ("a", 20, 1, 0), ("a", 40.5, 1, 0)])
    got = rows_of(S.sessionize(ev))
    assert [(r[3]) for r in got] == [3, 1]


def test_gap_sweep_never_rises(spark, sf001):
    sweep = rows_of(S.session_gap_sweep(M.clean_events(read_table(spark, sf001, "topic_messages"))))
    by_project: dict[str, list[int]] = {}
    for gap, project, sessions, _, _ in sweep:
        by_project.setdefault(project, []).append((gap, sessions))
    for runs in by_project.values():
        counts = [s for _, s in sorted(runs)]
        assert counts == sorted(counts, reverse=True)


def test_shared_events_counts(spark, sf001):
    got = S.sessionize(S.shared_event_pageviews(spark, read_table(spark, sf001, "events")))
    rows = got.collect()
    assert len(rows) == 6242 and sum(r.events for r in rows) == 9800


def test_dashboard_empty(spark):
    empty = spark.createDataFrame([], "project string, session_start timestamp, session_end timestamp, events bigint, total_views bigint, total_bytes bigint")
    assert rows_of(Rep.session_dashboard(empty)) == [(0, 0, 0, 0, None, None)]
    assert rows_of(Rep.hourly_trend(empty)) == []


def test_hourly_trend_fills_gaps(spark):
    rows = [("de", T0 + dt.timedelta(hours=10, minutes=5), 2), ("en", T0 + dt.timedelta(hours=10, minutes=40), 3), ("en", T0 + dt.timedelta(hours=13, minutes=10), 4)]
    df = spark.createDataFrame(rows, "project string, session_start timestamp, events bigint")
    got = rows_of(Rep.hourly_trend(df))
    assert [r[1] for r in got] == [5, 0, 0, 4]


def test_quantiles_are_actual_lengths(spark, sf001):
    sessions = read_table(spark, sf001, "session_metrics")
    got = rows_of(Rep.session_length_quantiles(sessions))
    exact = duck(sf001, """
        SELECT project, list(epoch_us(session_end) - epoch_us(session_start)) FROM session_metrics
        WHERE origin = 'stream' GROUP BY project""")
    lengths = {p: sorted(x / 1e6 for x in ls) for p, ls in exact}
    for project, n, *qs in got:
        ls = lengths[project]
        assert n == len(ls)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            ranks = [i + 1 for i, x in enumerate(ls) if abs(x - v) < 1e-6]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
