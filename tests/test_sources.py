"""Sources and sinks on files the tests write: edge TSV, dump files, topic folders, exports."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from navstream.operators import messages as M
from navstream.operators import navigation
from navstream.operators import parsing as P
from navstream.plans import loads
from navstream.sources import edges
from navstream.sources import warehouse as W
from navstream.sources.dumps import scan_lines
from navstream.sources.edges import edge_table_path, load_edges, scan_edges
from navstream.sources.topic import ENVELOPE_SCHEMA, read_topic

# Made-up edge rows with titles a lenient reader would mangle.
ODD_EDGES = [
    ("other-search", "NaN", "external", 3),
    ("other-empty", "null", "external", 4),
    ("NA", "None", "link", 10),
    ('"Quoted', "TRUE", "link", 11),
    (" spaced ", "Ünïcödé", "other", 12),
]


def write_gzip(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def tsv(rows) -> list[str]:
    return ["\t".join(str(x) for x in r) for r in rows]


def test_scan_edges_reads_titles_literally(spark, scratch):
    path = os.path.join(scratch, "edges.tsv.gz")
    write_gzip(path, tsv(ODD_EDGES))
    assert sorted(tuple(r) for r in scan_edges(spark, path).collect()) == sorted(ODD_EDGES)


def test_bad_count_fails_and_leaves_no_table(spark, scratch):
    path = os.path.join(scratch, "bad.tsv.gz")
    write_gzip(path, tsv(ODD_EDGES) + ["a\tb\tlink\t1.5"])
    root = os.path.join(scratch, "tables")
    with pytest.raises(Exception):  # a failed write surfaces as a Java error
        load_edges(spark, path, root).collect()
    assert not os.path.exists(os.path.join(edge_table_path(root, path), "_SUCCESS"))


def test_funnels_skip_most_of_a_loaded_edge_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(edges, "ROW_GROUP_BYTES", 1 << 14)
    path = os.path.join(scratch, "edges.tsv.gz")
    write_gzip(path, tsv((f"page {i * 7919 % 5000:05}", f"page {i:05}", "link", 10) for i in range(5000)))
    table = load_edges(spark, path, os.path.join(scratch, "tables"))
    funnels = spark.createDataFrame([(1, ["page 00000", "page 00000"]), (2, ["page 02919", "page 00001", None])], "funnel_id int, steps array<string>")
    steps = navigation.funnel_steps(table, funnels)
    assert {(row.funnel_id, row.step, row.transitions) for row in steps.collect()} == {(1, 1, 10), (2, 1, 10), (2, 2, 0)}
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(prev,page 02919)" in plan
    bounds = []
    for file in table.inputFiles():
        meta = pq.ParquetFile(file.removeprefix("file:")).metadata
        bounds += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    wanted = ("page 00000", "page 02919", "page 00001")
    read = [b for b in bounds if any(b.min <= page <= b.max for page in wanted)]
    assert len(bounds) >= 6 and len(read) <= len(bounds) / 2


def test_load_edges_reuses_table_per_source(spark, scratch):
    root = os.path.join(scratch, "tables")
    first = os.path.join(scratch, "a.tsv.gz")
    second = os.path.join(scratch, "b.tsv.gz")
    write_gzip(first, tsv(ODD_EDGES))
    write_gzip(second, tsv(ODD_EDGES[:2]))
    assert load_edges(spark, first, root).count() == 5
    os.remove(first)  # a later read of the same source must come from the written table
    assert sorted(tuple(r) for r in load_edges(spark, first, root).collect()) == sorted(ODD_EDGES)
    assert load_edges(spark, second, root).count() == 2


def test_scan_lines_positions_in_gzip_files(spark, scratch):
    root = os.path.join(scratch, "dumps")
    write_gzip(os.path.join(root, "pageviews-20240304-010000-s00.gz"), ["en A 1 1", "", "  ", "de B 2 2"])
    write_gzip(os.path.join(root, "pageviews-20240304-020000-s00.gz"), ["", "fr C 3 3"])
    got = rows_of(scan_lines(spark, root))
    assert got == [
        ("pageviews-20240304-010000-s00.gz", 1, "en A 1 1"),
        ("pageviews-20240304-010000-s00.gz", 2, ""),
        ("pageviews-20240304-010000-s00.gz", 3, "  "),
        ("pageviews-20240304-010000-s00.gz", 4, "de B 2 2"),
        ("pageviews-20240304-020000-s00.gz", 1, ""),
        ("pageviews-20240304-020000-s00.gz", 2, "fr C 3 3"),
    ]


def test_scan_lines_positions_across_splits(spark, scratch):
    path = os.path.join(scratch, "plain", "pageviews-20240304-030000-s00")
    os.makedirs(os.path.dirname(path))
    lines = [f"en Page_{i:05d} {i} {i * 10}" if i % 7 else "" for i in range(1, 5001)]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        scanned = scan_lines(spark, os.path.dirname(path))
        got = {r.line_pos: r.line for r in scanned.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_read_topic_starting_offsets(spark, scratch):
    topic = os.path.join(scratch, "topic")
    t0 = dt.datetime(2024, 1, 1)
    rows = [(None, b"{}", "pv", p, o, t0) for p in range(2) for o in range(5)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(topic)
    assert read_topic(spark, path=topic).count() == 10
    assert read_topic(spark, path=topic, start="latest").count() == 0
    committed = read_topic(spark, path=topic, start={"pv": {0: 3, 1: -1}})
    assert rows_of(committed.select("partition", "offset")) == [(0, 3), (0, 4)]


def test_export_round_trip(spark, scratch):
    topic = os.path.join(scratch, "topic")
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    # Made-up messages: nested value, JSON null, a null key and a malformed value.
    rows = [
        (b"A", b'{"project":"en","extra":{"a":[1,2]}}', "pv", 0, 0, t0),
        (None, b"null", "pv", 0, 1, t0),
        (b"", b"not json", "pv", 0, 2, t0),
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(topic)
    out = os.path.join(scratch, "export")
    assert loads.export_messages(spark, topic, out) == (2, 1)
    assert loads.export_messages(spark, topic, out) == (2, 1)
    back = loads.read_export(spark, out).selectExpr("partition", "offset", "timestamp", "key", "to_json(value) AS v")
    got = rows_of(back)
    millis = int(t0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got[0][:4] == (0, 0, millis, "A") and json.loads(got[0][4]) == {"project": "en", "extra": {"a": [1, 2]}}
    assert got[1][:4] == (0, 1, millis, None) and got[1][4] == "null"
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name)) as f:
                written.extend(f)
    assert any('"key":null' in line for line in written)


def test_stage_dump_files_rerun_appends(spark, scratch):
    dumps = os.path.join(scratch, "dumps")
    write_gzip(os.path.join(dumps, "pageviews-20240304-010000-s00.gz"), ["en A 1 1", "", "bad", '{"project":"de","title":"T"}'])
    raw = os.path.join(scratch, "raw")
    first = loads.stage_dump_files(spark, dumps, raw, dt.datetime(2024, 3, 4, 2, tzinfo=dt.timezone.utc))
    assert rows_of(first.select("source_file", "line_number")) == [
        ("pageviews-20240304-010000-s00.gz", 1),
        ("pageviews-20240304-010000-s00.gz", 3),
    ]
    loads.stage_dump_files(spark, dumps, raw, dt.datetime(2024, 3, 4, 3, tzinfo=dt.timezone.utc))
    table = W.read_raw_table(spark, raw)
    assert table.count() == 4 and table.select("ingested_at").distinct().count() == 2
    raws = {r.line_number: json.loads(r.j) for r in table.selectExpr("line_number", "to_json(raw) AS j").collect()}
    assert raws[3] == {"project": "de", "title": "T"}
    assert raws[1] == {"project": "en", "page": "A", "views": 1, "bytes": 1}


def test_publish_round_trip(spark, scratch):
    dumps = os.path.join(scratch, "dumps")
    write_gzip(os.path.join(dumps, "pageviews-20240304-010000-s00.gz"), ["en A 1 1", "en A 1 1", "x", '{"project":"de","title":"T","views":"7"}'])
    topic = os.path.join(scratch, "pageviews.live")
    assert loads.publish_pageviews(spark, dumps, topic_path=topic) == 3
    published = spark.read.parquet(topic)
    decoded = M.decode_messages(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint")).withColumn("timestamp", F.current_timestamp()))
    got = sorted((r.key, r.j) for r in decoded.selectExpr("key", "to_json(value) AS j").collect())
    assert [k for k, _ in got] == ["A", "A", "T"]
    assert json.loads(got[2][1]) == {"project": "de", "title": "T", "views": "7"}


def test_parse_after_file_scan_matches_table_parse(spark, scratch):
    dumps = os.path.join(scratch, "dumps")
    lines = ["en A 1 1", "", "　de B　C 2 2\r", "zz", "[1]"]
    write_gzip(os.path.join(dumps, "pageviews-20240304-010000-s00.gz"), lines)
    from_files = rows_of(P.parse_pageviews(scan_lines(spark, dumps)))
    table = spark.createDataFrame(
        [("pageviews-20240304-010000-s00.gz", i + 1, line) for i, line in enumerate(lines)],
        "source_file string, line_pos bigint, line string",
    )
    assert from_files == rows_of(P.parse_pageviews(table))
