"""Time expressions that are independent of the session time zone.

Timestamps are instants.  Hours, minutes and days are computed in UTC from
epoch microseconds, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole number of ``unit_micros`` since the epoch (UTC)."""
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(unit_micros)) * F.lit(unit_micros))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def plus_minutes(ts: Column, minutes: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def wall_clock_as_utc(spark: SparkSession, ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP)."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz).cast("timestamp")
