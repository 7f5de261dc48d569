"""Navigation jobs over the edge table stored in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navstream.operators import graph
from navstream.operators import navigation as nav
from navstream.sources.tables import read_table


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nav_edges")


def top_entries(spark: SparkSession, folder: str) -> DataFrame:
    return nav.top_entries(_edges(spark, folder))


def top_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return nav.top_transitions(_edges(spark, folder))


def top_dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    return nav.top_dropoffs(_edges(spark, folder))


def candidate_pages(spark: SparkSession, folder: str) -> DataFrame:
    return nav.candidate_pages(_edges(spark, folder))


def top_entries_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    return nav.top_entries_by_referrer(_edges(spark, folder))


def top_next_pages(spark: SparkSession, folder: str) -> DataFrame:
    return nav.top_next_pages(_edges(spark, folder))


def edge_summary(spark: SparkSession, folder: str) -> DataFrame:
    return nav.edge_summary(_edges(spark, folder))


def edge_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return nav.edge_type_totals(_edges(spark, folder))


def page_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    return nav.page_flow_balance(_edges(spark, folder))


def default_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return nav.default_funnel(_edges(spark, folder))


def funnel_steps(spark: SparkSession, folder: str) -> DataFrame:
    return nav.funnel_steps(_edges(spark, folder), read_table(spark, folder, "funnels"))


def funnel_completions(spark: SparkSession, folder: str) -> DataFrame:
    return nav.funnel_completions(_edges(spark, folder), read_table(spark, folder, "funnels"))


def funnel_dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    return nav.funnel_dropoffs(_edges(spark, folder), read_table(spark, folder, "funnels"))


def distinct_pages_approx(spark: SparkSession, folder: str) -> DataFrame:
    return nav.distinct_pages_approx(_edges(spark, folder))


def top_two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_two_hop_paths(_edges(spark, folder))


def entry_reach_depth(spark: SparkSession, folder: str) -> DataFrame:
    return graph.entry_reach_depth(_edges(spark, folder))


def navigation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.navigation_pagerank(_edges(spark, folder))


def build_edges_from_events(spark: SparkSession, folder: str) -> DataFrame:
    return graph.build_edges_from_events(read_table(spark, folder, "events"))
