"""Gap-based sessions.

A session is a maximal run of a key's events in which each event is at most
one gap after the previous one (events exactly one gap apart belong
together).  ``session_end`` is the last event plus the gap.

Batch sessionization never sorts a key's events in one task.  Events that
fall in the same gap-wide time slot are less than a gap apart and so always
share a session; the job first aggregates events per (key, slot) with a
map-side combine, then links consecutive non-empty slots of a key.  The
second step sees at most one row per slot, bounded by the key's time span
divided by the gap, however many events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navstream.functions.numbers import wide_sum
from navstream.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros, wall_clock_as_utc
from navstream.operators.messages import CLEAN_EVENTS_SQL

SESSION_COLUMNS = ("project", "session_start", "session_end", "events", "total_views", "total_bytes")


def _slot_totals(events: DataFrame, keys: Sequence[str], ts: str, slot_micros: int) -> DataFrame:
    return events.groupBy(*keys, F.floor(micros(F.col(ts)) / F.lit(slot_micros)).alias("_slot")).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        wide_sum("views").alias("_views"),
        wide_sum("bytes").alias("_bytes"),
    )


def _link_slots(slots: DataFrame, keys: Sequence[str], gap_micros: int, extra: Sequence[str] = ()) -> DataFrame:
    """Merge per-slot totals into sessions; ``extra`` columns partition the work further (e.g. the gap)."""
    part = [*extra, *keys]
    w = Window.partitionBy(*part).orderBy("_slot")
    gap = F.col("_gap") if "_gap" in slots.columns else F.lit(gap_micros)
    starts = F.when(
        F.lag("_last").over(w).isNull() | (micros(F.col("_first")) - micros(F.lag("_last").over(w)) > gap), 1
    ).otherwise(0)
    numbered = slots.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*part, "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("_last"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("total_views"),
        F.sum("_bytes").alias("total_bytes"),
    )


def sessionize(
    events: DataFrame, gap_minutes: int = 10, keys: Sequence[str] = ("project",), ts: str = "event_ts"
) -> DataFrame:
    """Gap sessions per key over events with ``views`` and ``bytes``.

    Output: the key columns, ``session_start, session_end, events,
    total_views, total_bytes`` (null if outside BIGINT).  Events without a time belong to no session
    and are left out.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    timed = events.filter(F.col(ts).isNotNull())
    sessions = _link_slots(_slot_totals(timed, keys, ts, gap), keys, gap)
    return sessions.select(
        *keys,
        "session_start",
        F.timestamp_micros(micros(F.col("_last")) + F.lit(gap)).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("total_views").try_cast("bigint").alias("total_views"),
        F.col("total_bytes").try_cast("bigint").alias("total_bytes"),
    )


def session_gap_sweep(
    events: DataFrame, gaps_minutes: Sequence[int] = (5, 10, 30, 60), keys: Sequence[str] = ("project",), ts: str = "event_ts"
) -> DataFrame:
    """Sessions, events and the longest session per key under several gaps.

    One scan and one slot aggregate (slots as wide as the smallest gap) serve
    every gap; each slot row is then repeated once per gap and linked.
    """
    slot = min(gaps_minutes) * MICROS_PER_MINUTE
    slots = _slot_totals(events.filter(F.col(ts).isNotNull()), keys, ts, slot)
    per_gap = slots.withColumn("gap_minutes", F.explode(F.array(*[F.lit(int(g)) for g in gaps_minutes]))).withColumn(
        "_gap", F.col("gap_minutes").cast("bigint") * F.lit(MICROS_PER_MINUTE)
    )
    sessions = _link_slots(per_gap, keys, slot, extra=["gap_minutes", "_gap"])
    length = F.floor(
        (micros(F.col("_last")) + F.col("_gap") - micros(F.col("session_start"))) / F.lit(MICROS_PER_SECOND)
    )
    return sessions.groupBy("gap_minutes", *keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").cast("bigint").alias("events"),
        F.max(length).cast("bigint").alias("longest_seconds"),
    ).select(F.col("gap_minutes").cast("int"), *keys, "sessions", "events", "longest_seconds")


def shared_event_pageviews(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Stand-in pageviews from the shared event stream, cleaned as the session job cleans topic events.

    project is the event type (null for every 50th event id), views the
    whole part of the value (null for every 17th), bytes the ``k`` of the
    props JSON times 100 (null for every 19th); time is read as UTC.  Null
    projects are dropped and null numbers become 0.
    """
    k = F.get_json_object(F.col("props"), "$.k").try_cast("bigint")
    eid = F.col("event_id")
    return events.select(
        F.when(eid % 50 != 0, F.col("event_type")).alias("project"),
        F.coalesce(F.when(eid % 17 != 0, F.floor("value").cast("bigint")), F.lit(0).cast("bigint")).alias("views"),
        F.coalesce(F.when(eid % 19 != 0, k * 100), F.lit(0).cast("bigint")).alias("bytes"),
        wall_clock_as_utc(spark, F.col("ts")).alias("event_ts"),
    ).filter(F.col("project").isNotNull())


# DuckDB reference queries: classic gaps-and-islands over the cleaned events.

SESSIONIZE_SQL = CLEAN_EVENTS_SQL + """
, cleaned AS (SELECT * FROM ev WHERE project IS NOT NULL)
, flagged AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY project ORDER BY event_ts) IS NULL
                   OR event_ts - lag(event_ts) OVER (PARTITION BY project ORDER BY event_ts) > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM cleaned
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY project ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT project, min(event_ts) AS session_start, max(event_ts) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS events, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY project, sid
"""

SESSION_GAP_SWEEP_SQL = CLEAN_EVENTS_SQL + """
, cleaned AS (SELECT * FROM ev WHERE project IS NOT NULL)
, gaps AS (SELECT unnest([5, 10, 30, 60]) AS gap_minutes)
, flagged AS (
  SELECT g.gap_minutes, c.project, c.event_ts,
         CASE WHEN lag(c.event_ts) OVER w IS NULL OR c.event_ts - lag(c.event_ts) OVER w > to_minutes(g.gap_minutes)
              THEN 1 ELSE 0 END AS new_session
  FROM cleaned c CROSS JOIN gaps g
  WINDOW w AS (PARTITION BY g.gap_minutes, c.project ORDER BY c.event_ts)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY gap_minutes, project ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
), sessions AS (
  SELECT gap_minutes, project, count(*) AS events,
         epoch_us(max(event_ts)) - epoch_us(min(event_ts)) + CAST(gap_minutes AS BIGINT) * 60000000 AS len_us
  FROM numbered GROUP BY gap_minutes, project, sid
)
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes, project, count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events,
       CAST(max(floor(len_us / 1000000)) AS BIGINT) AS longest_seconds
FROM sessions GROUP BY gap_minutes, project
"""

SESSIONIZE_SHARED_EVENTS_SQL = """
WITH pv AS (
  SELECT CASE WHEN event_id % 50 <> 0 THEN event_type END AS project,
         coalesce(CASE WHEN event_id % 17 <> 0 THEN CAST(floor(value) AS BIGINT) END, 0) AS views,
         coalesce(CASE WHEN event_id % 19 <> 0 THEN CAST(json_extract(props, '$.k') AS BIGINT) * 100 END, 0) AS bytes,
         ts AS event_ts
  FROM events
), cleaned AS (SELECT * FROM pv WHERE project IS NOT NULL AND event_ts IS NOT NULL)
, flagged AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY project ORDER BY event_ts) IS NULL
                   OR event_ts - lag(event_ts) OVER (PARTITION BY project ORDER BY event_ts) > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM cleaned
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY project ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT project, min(event_ts) AS session_start, max(event_ts) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS events, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY project, sid
"""
