"""Dump-line jobs over the dump-line table stored in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navstream.operators import parsing as P
from navstream.operators import profiling as prof
from navstream.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return P.accepted_records(_lines(spark, folder))


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.number_lines(_lines(spark, folder))


def parse_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_pageviews(_lines(spark, folder))


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_rejects(_lines(spark, folder))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    return P.head_rows(_lines(spark, folder))


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return prof.field_completeness(_records(spark, folder))


def profile_totals(spark: SparkSession, folder: str) -> DataFrame:
    return prof.profile_totals(_records(spark, folder))


def profile_top_projects(spark: SparkSession, folder: str) -> DataFrame:
    return prof.profile_top_projects(_records(spark, folder))


def profile_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return prof.profile_top_pages(_records(spark, folder))


def project_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    return prof.project_hour_totals(_records(spark, folder))


def top_pages_per_project(spark: SparkSession, folder: str) -> DataFrame:
    return prof.top_pages_per_project(_records(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return P.encode_messages(P.accepted_records(_lines(spark, folder), numbered=True))


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    return prof.trending_pages(_records(spark, folder))


def page_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return prof.page_traffic_report(_records(spark, folder), read_table(spark, folder, "nav_edges"))
