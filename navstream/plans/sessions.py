"""Session, raw-table and report jobs over the tables stored in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navstream.operators import messages as M
from navstream.operators import raw as R
from navstream.operators import reports as Rep
from navstream.operators import sessions as S
from navstream.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_pageviews")


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_metrics")


def _window(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.recent_sessions(_sessions(spark, folder))


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return S.sessionize(M.clean_events(read_table(spark, folder, "topic_messages")))


def session_gap_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return S.session_gap_sweep(M.clean_events(read_table(spark, folder, "topic_messages")))


def sessionize_shared_events(spark: SparkSession, folder: str) -> DataFrame:
    return S.sessionize(S.shared_event_pageviews(spark, read_table(spark, folder, "events")))


def seed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return R.seed_sessions(_raw(spark, folder))


def project_raw(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_raw(_raw(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_audit(_raw(spark, folder))


def raw_field_types(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_field_types(_raw(spark, folder))


def staged_reruns(spark: SparkSession, folder: str) -> DataFrame:
    return R.staged_reruns(_raw(spark, folder))


def recent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _window(spark, folder)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.session_summary(_window(spark, folder))


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.hourly_trend(_window(spark, folder))


def top_session_projects(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.top_session_projects(_window(spark, folder))


def latest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.latest_sessions(_sessions(spark, folder))


def session_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.session_dashboard(_window(spark, folder))


def dedupe_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.dedupe_sessions(_sessions(spark, folder))


def seed_stream_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.seed_stream_overlap(_sessions(spark, folder))


def daily_session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.daily_session_rollup(_sessions(spark, folder))


def session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.session_length_quantiles(_sessions(spark, folder))


def session_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Rep.session_table_audit(_sessions(spark, folder))
