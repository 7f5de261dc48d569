"""Reports over the session table.

The recent-sessions window is the report's base: sessions that started in
the ``hours`` before a reference time ``as_of`` (no upper bound), newest
first, cut to ``limit`` rows.  Summary, hourly trend and project ranking
see only the rows of that window.  The reference time is always a
parameter, never the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navstream.functions.ranking import top_k
from navstream.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, micros, utc_date, utc_hour

SIX = ("project", "session_start", "session_end", "events", "total_views", "total_bytes")
DEFAULT_AS_OF = dt.datetime(2024, 3, 11, 0, 0, tzinfo=dt.timezone.utc)


def window_order() -> list[Column]:
    return [
        F.col("session_start").desc(),
        F.col("project").asc_nulls_last(),
        F.col("session_end").desc_nulls_last(),
        F.col("events").desc_nulls_last(),
        F.col("total_views").desc_nulls_last(),
        F.col("total_bytes").desc_nulls_last(),
    ]


def _instant(as_of: dt.datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros_since_epoch = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros_since_epoch))


def recent_sessions(
    sessions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: int | None = 24, limit: int | None = 500
) -> DataFrame:
    """Sessions starting at or after ``as_of - hours``, newest first, at most ``limit``, ranked."""
    rows = sessions.select(*SIX)
    if hours is not None:
        since = F.timestamp_micros(micros(_instant(as_of)) - F.lit(hours * MICROS_PER_HOUR))
        rows = rows.filter(F.col("session_start") >= since)
    return top_k(rows, window_order(), limit).select("rank", *SIX)


def latest_sessions(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """The newest sessions in the table, with no time filter."""
    return recent_sessions(sessions, hours=None, limit=limit)


def session_summary(window: DataFrame) -> DataFrame:
    """Sessions, events, views and bytes over the window rows; nulls count as 0."""
    return window.agg(
        F.count(F.lit(1)).alias("sessions"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a)
            for c, a in (("events", "events"), ("total_views", "views"), ("total_bytes", "bytes"))
        ],
    )


def hourly_trend(window: DataFrame) -> DataFrame:
    """Events per UTC hour of session start, every hour from the first to the last, gaps as 0."""
    per_hour = window.groupBy(utc_hour(F.col("session_start")).alias("hour")).agg(
        F.sum("events").cast("bigint").alias("total_events")
    )
    span = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).filter(F.col("lo").isNotNull())
    hours = span.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events")
    )


def top_session_projects(window: DataFrame, k: int = 10) -> DataFrame:
    """Projects with the most events over the window rows; null project dropped."""
    totals = (
        window.filter(F.col("project").isNotNull())
        .groupBy("project")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )
    return top_k(totals, [F.col("events").desc(), F.col("project").asc()], k).select("rank", "project", "events")


def session_dashboard(window: DataFrame) -> DataFrame:
    """Totals, busiest hour and busiest project of the window in one row, from one read of it.

    Each window row is fanned out to three grouping levels (hour, project and
    all) and aggregated once; the final one-row aggregate picks the busiest
    hour (earliest on ties) and the busiest project (byte-wise first on ties).
    """
    levels = F.array(
        F.struct(F.lit("hour").alias("level"), utc_hour(F.col("session_start")).alias("hour"), F.lit(None).cast("string").alias("project")),
        F.struct(F.lit("project").alias("level"), F.lit(None).cast("timestamp").alias("hour"), F.col("project").alias("project")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("timestamp").alias("hour"), F.lit(None).cast("string").alias("project")),
    )
    fanned = window.select(F.explode(levels).alias("g"), "events", "total_views", "total_bytes").select(
        "g.*", "events", "total_views", "total_bytes"
    )
    grouped = fanned.groupBy("level", "hour", "project").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("events").alias("ev"),
        F.sum("total_views").alias("vw"),
        F.sum("total_bytes").alias("by"),
    )
    is_all = F.col("level") == "all"
    is_hour = F.col("level") == "hour"
    is_project = (F.col("level") == "project") & F.col("project").isNotNull()
    return grouped.agg(
        F.coalesce(F.max(F.when(is_all, F.col("n"))), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.max(F.when(is_all, F.col("ev"))), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.max(F.when(is_all, F.col("vw"))), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.max(F.when(is_all, F.col("by"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.min_by(F.when(is_hour, F.col("hour")), F.when(is_hour, F.struct((-F.col("ev")).alias("e"), F.col("hour").alias("h")))).alias("busiest_hour"),
        F.min_by(
            F.when(is_project, F.col("project")), F.when(is_project, F.struct((-F.col("ev")).alias("e"), F.col("project").alias("p")))
        ).alias("top_project"),
    )


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """One row per distinct session write (seven values, null equal to null) with its earliest load and copies."""
    keys = [*SIX, "origin"]
    return sessions.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies"))


def seed_stream_overlap(sessions: DataFrame) -> DataFrame:
    """Project-days where both seeded and streamed rows count events."""
    day = utc_date(F.col("session_start"))
    per_day = sessions.groupBy("project", day.alias("day")).agg(
        F.sum(F.when(F.col("origin") == "seed", F.col("events"))).alias("seed_events"),
        F.sum(F.when(F.col("origin") == "stream", F.col("events"))).alias("stream_events"),
    )
    return per_day.filter((F.col("seed_events") > 0) & (F.col("stream_events") > 0)).select(
        "project", "day", F.col("seed_events").cast("bigint"), F.col("stream_events").cast("bigint")
    )


def daily_session_rollup(sessions: DataFrame) -> DataFrame:
    """Session totals per (day, project), per day and overall, as one ROLLUP."""
    rolled = sessions.rollup(utc_date(F.col("session_start")).alias("day"), "project").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    level = F.when(F.col("_gid") == 0, "day_project").when(F.col("_gid") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "project", "sessions", "events", "views", "bytes")


def session_length_quantiles(sessions: DataFrame, origin: str = "stream", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile session length (seconds) per project.

    ``percentile_approx`` is a mergeable sketch whose rank error is at most
    1/``accuracy`` of the row count, and every answer is an actual length.
    """
    length = (micros(F.col("session_end")) - micros(F.col("session_start"))) / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    per = sessions.filter(F.col("origin") == origin).groupBy("project").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    return per.select("project", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def session_table_audit(sessions: DataFrame) -> DataFrame:
    """Per origin: rows, distinct sessions, time range and last write."""
    return sessions.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("project", "session_start", "session_end").alias("distinct_sessions"),
        F.min("session_start").alias("first_start"),
        F.max("session_end").alias("last_end"),
        F.max("loaded_at").alias("last_loaded"),
    )


# DuckDB reference queries over the session table, used by the test suite.

_WINDOW_SQL = """
WITH w AS (
  SELECT CAST(row_number() OVER (ORDER BY session_start DESC, project NULLS LAST, session_end DESC NULLS LAST,
                                 events DESC NULLS LAST, total_views DESC NULLS LAST, total_bytes DESC NULLS LAST) AS INTEGER) AS rank,
         project, session_start, session_end, events, total_views, total_bytes
  FROM session_metrics WHERE session_start >= TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 24 HOUR
  ORDER BY rank LIMIT 500
)
"""

RECENT_SESSIONS_SQL = _WINDOW_SQL + "SELECT * FROM w"

SESSION_SUMMARY_SQL = _WINDOW_SQL + """
SELECT count(*) AS sessions, CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(total_views), 0) AS BIGINT) AS views, CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS bytes
FROM w
"""

HOURLY_TREND_SQL = _WINDOW_SQL + """
, h AS (SELECT time_bucket(INTERVAL 1 HOUR, session_start) AS hour, sum(events) AS e FROM w GROUP BY 1)
, span AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)
SELECT span.hour, CAST(coalesce(h.e, 0) AS BIGINT) AS total_events FROM span LEFT JOIN h USING (hour)
"""

TOP_SESSION_PROJECTS_SQL = _WINDOW_SQL + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, project) AS INTEGER) AS rank, project, events
FROM (SELECT project, CAST(sum(events) AS BIGINT) AS events FROM w WHERE project IS NOT NULL GROUP BY project)
ORDER BY rank LIMIT 10
"""

LATEST_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY session_start DESC, project NULLS LAST, session_end DESC NULLS LAST,
                               events DESC NULLS LAST, total_views DESC NULLS LAST, total_bytes DESC NULLS LAST) AS INTEGER) AS rank,
       project, session_start, session_end, events, total_views, total_bytes
FROM session_metrics ORDER BY rank LIMIT 20
"""

SESSION_DASHBOARD_SQL = _WINDOW_SQL + """
, h AS (SELECT time_bucket(INTERVAL 1 HOUR, session_start) AS hour, sum(events) AS e FROM w GROUP BY 1)
, p AS (SELECT project, sum(events) AS e FROM w WHERE project IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM w) AS sessions,
       (SELECT CAST(coalesce(sum(events), 0) AS BIGINT) FROM w) AS events,
       (SELECT CAST(coalesce(sum(total_views), 0) AS BIGINT) FROM w) AS views,
       (SELECT CAST(coalesce(sum(total_bytes), 0) AS BIGINT) FROM w) AS bytes,
       (SELECT hour FROM h ORDER BY e DESC, hour LIMIT 1) AS busiest_hour,
       (SELECT project FROM p ORDER BY e DESC, project LIMIT 1) AS top_project
"""

DEDUPE_SESSIONS_SQL = """
SELECT project, session_start, session_end, events, total_views, total_bytes, origin,
       min(loaded_at) AS loaded_at, count(*) AS copies
FROM session_metrics GROUP BY ALL
"""

SEED_STREAM_OVERLAP_SQL = """
SELECT project, CAST(timezone('UTC', session_start) AS DATE) AS day,
       CAST(sum(events) FILTER (WHERE origin = 'seed') AS BIGINT) AS seed_events,
       CAST(sum(events) FILTER (WHERE origin = 'stream') AS BIGINT) AS stream_events
FROM session_metrics GROUP BY ALL
HAVING sum(events) FILTER (WHERE origin = 'seed') > 0 AND sum(events) FILTER (WHERE origin = 'stream') > 0
"""

DAILY_SESSION_ROLLUP_SQL = """
SELECT CASE grouping(day, project) WHEN 0 THEN 'day_project' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, project, count(*) AS sessions, CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(total_views), 0) AS BIGINT) AS views, CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS bytes
FROM (SELECT *, CAST(timezone('UTC', session_start) AS DATE) AS day FROM session_metrics)
GROUP BY ROLLUP (day, project)
"""

SESSION_TABLE_AUDIT_SQL = """
SELECT origin, count(*) AS rows, count(DISTINCT (project, session_start, session_end)) AS distinct_sessions,
       min(session_start) AS first_start, max(session_end) AS last_end, max(loaded_at) AS last_loaded
FROM session_metrics GROUP BY origin
"""
