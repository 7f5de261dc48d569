"""Navigation reports: a small hand-made edge set with known answers, and DuckDB oracles over stored tables."""

from __future__ import annotations

import pytest

from table_checks import duck, rows_of, same_rows
from navstream.operators import navigation as nav
from navstream.sources.tables import read_table

EDGES = [
    ("other-search", "A", "external", 100),
    ("other-empty", "A", "external", 20),
    ("other-internal", "B", "external", 30),
    ("other-external", "C", "external", 30),
    ("other-other", "C", "external", 500),
    ("other-search", "NaN", "external", 3),
    ("A", "B", "link", 40),
    ("A", "B", "other", 5),
    ("B", "C", "link", 25),
    ("A", "other-other", "other", 7),
    ("B", "other-other", "other", 9),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "prev string, curr string, type string, n bigint")


def funnels_df(spark, rows):
    return spark.createDataFrame(rows, "funnel_id bigint, steps array<string>")


def test_top_entries_keeps_nan_title(edges):
    assert rows_of(nav.top_entries(edges)) == [(1, "A", 120), (2, "B", 30), (3, "C", 30), (4, "NaN", 3)]


def test_top_transitions_and_dropoffs(edges):
    assert [r[-1] for r in rows_of(nav.top_transitions(edges, 2))] == [500, 100]
    assert rows_of(nav.top_dropoffs(edges)) == [(1, "B", 9), (2, "A", 7)]


def test_candidate_pages_keep_exit_marker(edges):
    got = rows_of(nav.candidate_pages(edges))
    assert [(c, n) for _, c, n in got] == [("C", 555), ("A", 120), ("B", 75), ("other-other", 16), ("NaN", 3)]


def test_edge_summary(edges):
    assert rows_of(nav.edge_summary(edges)) == [(11, 5, 7, 769)]


def test_edge_summary_empty(spark):
    empty = spark.createDataFrame([], "prev string, curr string, type string, n bigint")
    assert rows_of(nav.edge_summary(empty)) == [(0, 0, 0, 0)]


def test_funnels(spark, edges):
    funnels = funnels_df(spark, [(1, ["A", "B", "C"]), (2, ["A", "B", "A", "B"]), (3, ["A"]), (4, []), (5, None)])
    steps = rows_of(nav.funnel_steps(edges, funnels))
    assert steps == [
        (1, 1, "A", "B", 45),
        (1, 2, "B", "C", 25),
        (2, 1, "A", "B", 45),
        (2, 2, "B", "A", 0),
        (2, 3, "A", "B", 45),
    ]
    assert rows_of(nav.funnel_completions(edges, funnels)) == [(1, 25), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_funnel_dropoffs(spark, edges):
    funnels = funnels_df(spark, [(1, ["A", "B", "C"]), (2, ["A", "B", "A", "B"])])
    got = rows_of(nav.funnel_dropoffs(edges, funnels))
    assert got == [
        (1, 1, "A", "B", 45, None, None, None),
        (1, 2, "B", "C", 25, 45, 20, round(25 / 45, 6)),
        (2, 1, "A", "B", 45, None, None, None),
        (2, 2, "B", "A", 0, 45, 45, 0.0),
        (2, 3, "A", "B", 45, 0, -45, None),
    ]


def test_default_funnel(edges):
    assert rows_of(nav.default_funnel(edges)) == [(1, "C", "A", 0), (2, "A", "B", 45)]


def test_page_flow_balance(edges):
    got = {r[0]: r[1:] for r in rows_of(nav.page_flow_balance(edges))}
    assert got["A"] == (120, 120, 45, 7, round(7 / 120, 6))
    assert got["B"] == (75, 30, 25, 9, round(9 / 75, 6))
    assert got["C"][:4] == (555, 30, 0, 0)
    assert "other-other" not in got


ORACLES = {
    "top_entries": (nav.top_entries, nav.TOP_ENTRIES_SQL),
    "top_transitions": (nav.top_transitions, nav.TOP_TRANSITIONS_SQL),
    "top_dropoffs": (nav.top_dropoffs, nav.TOP_DROPOFFS_SQL),
    "candidate_pages": (nav.candidate_pages, nav.CANDIDATE_PAGES_SQL),
    "top_entries_by_referrer": (nav.top_entries_by_referrer, nav.TOP_ENTRIES_BY_REFERRER_SQL),
    "top_next_pages": (nav.top_next_pages, nav.TOP_NEXT_PAGES_SQL),
    "edge_summary": (nav.edge_summary, nav.EDGE_SUMMARY_SQL),
    "edge_type_totals": (nav.edge_type_totals, nav.EDGE_TYPE_TOTALS_SQL),
    "page_flow_balance": (nav.page_flow_balance, nav.PAGE_FLOW_BALANCE_SQL),
    "default_funnel": (nav.default_funnel, nav.DEFAULT_FUNNEL_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_oracle(spark, name, scale):
    from table_checks import data_dir

    folder = data_dir(scale)
    fn, sql = ORACLES[name]
    same_rows(fn(read_table(spark, folder, "nav_edges")), duck(folder, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnels_against_oracle(spark, scale):
    from table_checks import data_dir

    folder = data_dir(scale)
    edges = read_table(spark, folder, "nav_edges")
    funnels = read_table(spark, folder, "funnels")
    same_rows(nav.funnel_steps(edges, funnels), duck(folder, nav.FUNNEL_STEPS_SQL))
    same_rows(nav.funnel_completions(edges, funnels), duck(folder, nav.FUNNEL_COMPLETIONS_SQL))
    same_rows(nav.funnel_dropoffs(edges, funnels), duck(folder, nav.FUNNEL_DROPOFFS_SQL))


def test_distinct_pages_approx_within_two_percent(spark, sf001):
    edges = read_table(spark, sf001, "nav_edges")
    exact = duck(sf001, "SELECT count(DISTINCT t) FROM (SELECT prev AS t FROM nav_edges UNION ALL SELECT curr FROM nav_edges)")[0][0]
    (est,) = nav.distinct_pages_approx(edges).collect()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_rank_all_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from navstream.functions.ranking import rank_all

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id")).repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.id, r.rank) for r in rank_all(df, order).collect()}
    want = {(r.id, r.rank) for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == want
