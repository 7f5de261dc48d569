"""Operators over the pageview topic: one row per message in the Kafka envelope.

Envelope columns: ``key BINARY, value BINARY, topic STRING, partition INT,
offset BIGINT, timestamp TIMESTAMP``.  The same functions serve a batch read
of the topic, a Parquet copy of it, or a streaming read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navstream.functions import json as J
from navstream.functions.ranking import top_k
from navstream.functions.time import MICROS_PER_HOUR, micros

# Offsets per block when a per-partition scan is split into parallel pieces.
BLOCK_OFFSETS = 1 << 16

def message_key(key: Column) -> Column:
    """The key as UTF-8 text; null or empty keys give null; invalid bytes become U+FFFD."""
    return F.nullif(F.make_valid_utf8(key.cast("string")), F.lit(""))


def value_text(value: Column) -> Column:
    """The value as UTF-8 text, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _with_text_and_value(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the value as text (``_text``) and its JSON value (``_value``), parsed once."""
    texts = messages.select(*keep, value_text(F.col("value")).alias("_text"))
    return J.with_single_json(texts, "_text", "_value")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its key as text and its value parsed as JSON (null when malformed)."""
    keep = ["topic", "partition", "offset", "timestamp", "key"]
    parsed = _with_text_and_value(messages, keep)
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        message_key(F.col("key")).alias("key"),
        F.col("_value").alias("value"),
        F.col("_value").isNull().alias("malformed"),
    )


def _payloads(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the parsed value (``_value``) and the JSON object that it holds, else null, as ``record``.

    A value that is an object is the record.  A value that is a JSON string is
    parsed once more and counts when that gives exactly one object.  Objects
    are recognised from the text, so no value's schema is built.
    """
    outer = _with_text_and_value(messages, keep)
    inner_text = F.when(J.looks_like_string(F.col("_text")), F.try_variant_get("_value", "$", "string"))
    staged = J.with_single_json(outer.withColumn("_inner_text", inner_text), "_inner_text", "_inner")
    record = F.when(F.col("_value").isNotNull() & J.looks_like_object(F.col("_text")), F.col("_value")).when(
        F.col("_inner").isNotNull() & J.looks_like_object(F.col("_inner_text")), F.col("_inner")
    )
    return staged.select(*keep, "_value", record.alias("record"))


def unwrap_records(messages: DataFrame, *more: str) -> DataFrame:
    """Messages whose payload is a JSON object, with the envelope, ``more`` columns and the object as ``record``."""
    envelope = ["topic", "partition", "offset", "timestamp"]
    found = _payloads(messages, [*envelope, "key", *more])
    return found.select(*envelope, message_key(F.col("key")).alias("key"), *more, "record").filter(F.col("record").isNotNull())


def skipped_messages(messages: DataFrame) -> DataFrame:
    """The messages that :func:`unwrap_records` leaves out, unchanged, with the ``reason``.

    ``empty`` without a value, ``malformed`` when it is not exactly one JSON value, else ``not_object``.
    """
    envelope = ["topic", "partition", "offset", "timestamp", "key", "value"]
    empty = F.coalesce(F.octet_length("value"), F.lit(0)) == 0
    reason = F.when(empty, "empty").when(F.col("_value").isNull(), "malformed").otherwise("not_object")
    return _payloads(messages, envelope).filter(F.col("record").isNull()).select(*envelope, reason.alias("reason"))


def unwrap_payloads(messages: DataFrame) -> DataFrame:
    """Kept messages (see :func:`unwrap_records`) as ``partition, offset, timestamp, key, record``."""
    return unwrap_records(messages).drop("topic")


def clean_events(messages: DataFrame) -> DataFrame:
    """Typed pageview events as the session job reads them.

    The value must itself be a JSON object (no unwrapping).  ``project`` and
    ``page`` are the fields as text; ``views`` and ``bytes`` are JSON
    integers within BIGINT, else 0.  Rows with a null project are dropped;
    the message time is the event time.  Each value is parsed once.
    """
    parsed = _with_text_and_value(messages, ["partition", "offset", "timestamp"])
    value = F.when(J.looks_like_object(F.col("_text")), F.col("_value"))
    staged = parsed.select("partition", "offset", "timestamp", "_text", value.alias("_object"))
    obj = F.col("_object")
    fields = [
        J.source_text_field(obj, "project", F.col("_text")).alias("project"),
        J.source_text_field(obj, "page", F.col("_text")).alias("page"),
        F.coalesce(J.integer_field(obj, "views"), F.lit(0).cast("bigint")).alias("views"),
        F.coalesce(J.integer_field(obj, "bytes"), F.lit(0).cast("bigint")).alias("bytes"),
        F.col("timestamp").alias("event_ts"),
    ]
    return staged.select("partition", "offset", *fields).filter(F.col("project").isNotNull())


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages in each (topic, partition) that has any."""
    return messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per partition: messages, offset range, offsets missing from that range, and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
    )


def hot_message_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most messages and their share of all messages.

    Null and empty keys are left out of the ranking but count in the total,
    which is a scalar subquery over the same messages.
    """
    keyed = messages.select(message_key(F.col("key")).alias("key"))
    counts = keyed.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = messages.agg(F.count(F.lit(1))).scalar()
    ranked = top_k(counts, [F.col("messages").desc(), F.col("key").asc()], k)
    return ranked.select("rank", "key", "messages", (F.col("messages").cast("double") / total).alias("share"))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Groups of messages with the same partition, key bytes and value bytes, seen at least twice.

    The first pass shuffles only 64-bit hashes of key and value to find
    candidate groups; only messages in those groups are shuffled whole for
    the exact comparison, so large payloads that occur once never move.
    """
    hashed = messages.select(
        "*",
        F.col("key").isNull().alias("_nokey"),
        F.xxhash64("key").alias("_hk"),
        F.xxhash64("value").alias("_hv"),
        F.coalesce(F.length("value"), F.lit(-1)).alias("_lv"),
    )
    fkeys = ["topic", "partition", "_nokey", "_hk", "_hv", "_lv"]
    candidates = hashed.groupBy(*fkeys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n")
    repeated = hashed.join(candidates, fkeys, "left_semi")
    groups = repeated.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return groups.filter(F.col("copies") >= 2)


def running_max_before(
    df: DataFrame, group: list[str], position: str, value: str, out: str, block_rows: int = BLOCK_OFFSETS
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group at a smaller ``position``.

    The scan is split into blocks of ``block_rows`` positions: a small table of
    per-block maxima gives each block the maximum of everything before it,
    and rows take the running maximum inside their block.  A group of any
    size is spread over many tasks.
    """
    blocks = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_rows)))
    maxima = blocks.groupBy(*group, "_block").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*group, "_block", F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy(*group, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(carry, [*group, "_block"])
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(within)))
        .drop("_block", "_carry")
    )


def late_messages(messages: DataFrame, allowed_minutes: int = 15) -> DataFrame:
    """Messages more than ``allowed_minutes`` behind the latest time already seen in their partition."""
    base = messages.select("topic", "partition", "offset", "timestamp")
    seen = running_max_before(base, ["topic", "partition"], "offset", "timestamp", "seen_max")
    lag = (micros(F.col("seen_max")) - micros(F.col("timestamp"))) / F.lit(1000)
    return seen.select(
        "topic", "partition", "offset", "timestamp", F.floor(lag).cast("bigint").alias("lag_ms")
    ).filter(F.col("lag_ms") > allowed_minutes * 60 * 1000)


def frequent_pages(events: DataFrame, support: float = 0.001) -> DataFrame:
    """Pages that make up at least ``support`` of events with a page, with their counts.

    One pass over the events: per-page counts come from a partial
    (map-side) aggregate, so the shuffle carries at most one row per page
    per task, and the total is summed from those same counts (the shuffle
    is reused, not recomputed).  Counts are exact, well inside any error
    bound a one-pass sketch would allow.
    """
    counts = events.filter(F.col("page").isNotNull()).groupBy("page").agg(F.count(F.lit(1)).alias("events_estimate"))
    total = counts.agg(F.sum("events_estimate")).scalar()
    return counts.filter(F.col("events_estimate") >= F.lit(support) * total)


def approx_distinct_pages_per_project(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per project: exact events and an estimate of distinct pages (HyperLogLog++, ``rsd`` error)."""
    return events.groupBy("project").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("page", rsd).cast("double").alias("pages_estimate"),
    )


def hourly_views_trend_fit(events: DataFrame) -> DataFrame:
    """Least-squares line through each project's hourly views, zero-filled, and next-hour forecast.

    Hours without events contribute y = 0, so only hours with events need to
    be seen: with x counted from the first hour and H hours in all,
    ``sum x`` and ``sum x^2`` are closed forms of H, and ``sum y`` and
    ``sum x*y`` come from one aggregate per project over hourly sums.  Sums are
    exact decimals until the final division.
    """
    hourly = events.groupBy("project", F.floor(micros(F.col("event_ts")) / F.lit(MICROS_PER_HOUR)).alias("h")).agg(
        F.sum(F.col("views").cast("decimal(38,0)")).alias("y")
    )
    dec = "decimal(38,0)"
    per = hourly.groupBy("project").agg(
        F.min("h").alias("h0"),
        F.max("h").alias("h1"),
        F.sum("y").cast(dec).alias("sy"),
        F.sum((F.col("h").cast(dec) * F.col("y")).cast(dec)).alias("shy"),
    )
    hours = (F.col("h1") - F.col("h0") + 1).cast(dec)
    sx = (hours * (hours - 1) / 2).cast(dec)
    sxx = ((hours - 1) * hours * (hours * 2 - 1) / 6).cast(dec)
    sxy = (F.col("shy") - F.col("h0").cast(dec) * F.col("sy")).cast(dec)
    num = (hours * sxy - sx * F.col("sy")).cast("double")
    den = (hours * sxx - sx * sx).cast("double")
    slope = F.when(hours > 1, num / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy").cast("double") - slope * sx.cast("double")) / hours.cast("double")
    return per.select(
        "project",
        hours.cast("bigint").alias("hours"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * hours.cast("double")).alias("forecast"),
    )


def export_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages shaped for a JSON-lines export: epoch-millisecond time, text key, nested value."""
    parsed = _with_text_and_value(messages, ["partition", "offset", "timestamp", "key"])
    fields = [
        F.floor(micros(F.col("timestamp")) / F.lit(1000)).cast("bigint").alias("timestamp"),
        message_key(F.col("key")).alias("key"),
        F.col("_value").alias("value"),
    ]
    return parsed.select("partition", "offset", *fields).filter(F.col("value").isNotNull())


# DuckDB reference queries over the topic table, used by the test suite.

CLEAN_EVENTS_SQL = """
WITH t AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS txt FROM topic_messages
), obj AS (
  SELECT * FROM t WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
), ev AS (
  SELECT partition, "offset",
    CASE WHEN json_type(txt, '$.project') = 'VARCHAR' THEN json_extract_string(txt, '$.project')
         WHEN json_type(txt, '$.project') <> 'NULL' THEN CAST(json_extract(txt, '$.project') AS VARCHAR) END AS project,
    CASE WHEN json_type(txt, '$.page') = 'VARCHAR' THEN json_extract_string(txt, '$.page')
         WHEN json_type(txt, '$.page') <> 'NULL' THEN CAST(json_extract(txt, '$.page') AS VARCHAR) END AS page,
    coalesce(CASE WHEN json_type(txt, '$.views') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(txt, '$.views') AS BIGINT) END, 0) AS views,
    coalesce(CASE WHEN json_type(txt, '$.bytes') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(txt, '$.bytes') AS BIGINT) END, 0) AS bytes,
    "timestamp" AS event_ts
  FROM obj
)
"""

CLEAN_EVENTS_ONLY_SQL = CLEAN_EVENTS_SQL + """
SELECT * FROM ev WHERE project IS NOT NULL
"""

MESSAGE_COUNTS_SQL = """
SELECT topic, partition, count(*) AS messages FROM topic_messages GROUP BY topic, partition
"""

PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_messages GROUP BY topic, partition
"""

HOT_MESSAGE_KEYS_SQL = """
WITH k AS (SELECT NULLIF(decode(key), '') AS key FROM topic_messages),
     c AS (SELECT key, count(*) AS messages FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM topic_messages) AS share
FROM c ORDER BY rank LIMIT 20
"""

REPEATED_PAYLOADS_SQL = """
SELECT topic, partition, key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_messages GROUP BY topic, partition, key, value HAVING count(*) >= 2
"""

LATE_MESSAGE_REPORT_SQL = """
SELECT topic, partition, "offset", "timestamp", lag_ms FROM (
  SELECT *, CAST(floor((epoch_us(seen_max) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM topic_messages))
WHERE lag_ms > 15 * 60 * 1000
"""

FREQUENT_PAGES_SQL = CLEAN_EVENTS_SQL + """
, paged AS (SELECT page FROM ev WHERE project IS NOT NULL AND page IS NOT NULL)
SELECT page, count(*) AS events_estimate FROM paged GROUP BY page
HAVING count(*) >= 0.001 * (SELECT count(*) FROM paged)
"""

HOURLY_VIEWS_TREND_FIT_SQL = CLEAN_EVENTS_SQL + """
, hourly AS (
  SELECT project, CAST(floor(epoch_us(event_ts) / 3600000000) AS BIGINT) AS h, sum(views) AS y
  FROM ev WHERE project IS NOT NULL GROUP BY project, h
), bounds AS (
  SELECT project, min(h) AS h0, max(h) - min(h) + 1 AS hours FROM hourly GROUP BY project
), filled AS (
  SELECT b.project, b.hours, CAST(g.x AS DOUBLE) AS x, CAST(coalesce(hr.y, 0) AS DOUBLE) AS y
  FROM bounds b, LATERAL (SELECT unnest(range(b.hours)) AS x) g
  LEFT JOIN hourly hr ON hr.project = b.project AND hr.h = b.h0 + g.x
), fit AS (
  SELECT project, any_value(hours) AS hours,
         CASE WHEN any_value(hours) > 1 THEN regr_slope(y, x) ELSE 0.0 END AS slope,
         avg(y) AS ybar, avg(x) AS xbar
  FROM filled GROUP BY project
)
SELECT project, hours, slope, ybar - slope * xbar AS intercept, ybar - slope * xbar + slope * hours AS forecast FROM fit
"""
