"""Dump-line queries over the stored tables against DuckDB reference queries."""

from __future__ import annotations

import pytest

from table_checks import data_dir, duck, same_rows
from navstream.operators import parsing as P
from navstream.operators import profiling as prof
from navstream.sources.tables import read_table

LINE_QUERIES = {
    "number_lines": (P.number_lines, P.NUMBER_LINES_SQL),
    "parse_pageviews": (P.parse_pageviews, P.PARSE_PAGEVIEWS_SQL),
    "parse_rejects": (P.parse_rejects, P.PARSE_REJECTS_SQL),
    "head_rows": (P.head_rows, P.HEAD_ROWS_SQL),
}

RECORD_QUERIES = {
    "field_completeness": (prof.field_completeness, prof.FIELD_COMPLETENESS_SQL),
    "profile_totals": (prof.profile_totals, prof.PROFILE_TOTALS_SQL),
    "profile_dump": (prof.profile_by_file, prof.PROFILE_DUMP_SQL),
    "profile_top_projects": (prof.profile_top_projects, prof.PROFILE_TOP_PROJECTS_SQL),
    "profile_top_pages": (prof.profile_top_pages, prof.PROFILE_TOP_PAGES_SQL),
    "project_hour_totals": (prof.project_hour_totals, prof.PROJECT_HOUR_TOTALS_SQL),
    "top_pages_per_project": (prof.top_pages_per_project, prof.TOP_PAGES_PER_PROJECT_SQL),
    "trending_pages": (prof.trending_pages, prof.TRENDING_PAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(LINE_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_queries(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = LINE_QUERIES[name]
    same_rows(fn(read_table(spark, folder, "dump_lines")), duck(folder, sql))


@pytest.mark.parametrize("name", sorted(RECORD_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_queries(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = RECORD_QUERIES[name]
    same_rows(fn(P.accepted_records(read_table(spark, folder, "dump_lines"))), duck(folder, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_traffic_report(spark, scale):
    folder = data_dir(scale)
    records = P.accepted_records(read_table(spark, folder, "dump_lines"))
    same_rows(prof.page_traffic_report(records, read_table(spark, folder, "nav_edges")), duck(folder, prof.PAGE_TRAFFIC_REPORT_SQL))
