"""Numbering, parsing and validating pageview dump lines.

A dump file holds one record per line, either a JSON object or the text form
``project page views bytes`` (the page may contain inner spaces).  Lines are
numbered within their file before parsing, skipping blank lines, so rejected
lines leave gaps in the accepted records' numbers.

Input lines are ``(source_file, line_pos, line)`` where ``line_pos`` is the
1-based physical position in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navstream.functions import json as J
from navstream.functions.ranking import top_k_per_group
from navstream.functions.rows import settle
from navstream.functions.text import ascii_bigint, split_ws, strip_ws

# Reject reasons.
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"
NOT_OBJECT = "not_object"

# Lines per numbering block: the unit of work of the line-numbering shuffle.
BLOCK_LINES = 1 << 16

FIELDS = ("project", "page", "views", "bytes")


def number_within(
    df: DataFrame, group: list[str], position: str, out: str, block_rows: int = BLOCK_LINES
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row by ``position`` within ``group``, with no gaps.

    Rows are cut into blocks of ``block_rows`` consecutive positions.  A small
    table of per-block row counts gives each block its starting number, and
    rows are numbered inside their block.  No task ever holds more than one
    block of a group, however large the group is.
    """
    blocks = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_rows)))
    counts = blocks.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_block").orderBy(position)
    return (
        blocks.join(starts, [*group, "_block"])
        .withColumn(out, (F.col("_start") + F.row_number().over(within)).cast("bigint"))
        .drop("_block", "_start")
    )


def trim_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines as trimmed ``text``, with their file and their position if they have one."""
    keep = [name for name in ("source_file", "line_pos") if name in lines.columns]
    return lines.select(*keep, strip_ws(F.col("line")).alias("text")).filter(F.col("text") != "")


def number_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their number within the file and their trimmed text.

    Output: ``source_file, line_pos, line_number, text``.
    """
    numbered = number_within(trim_lines(lines), ["source_file"], "line_pos", "line_number")
    return numbered.select("source_file", "line_pos", "line_number", "text")


def _text_record(tokens: Column) -> dict[str, Column]:
    count = F.size(tokens)
    views = ascii_bigint(F.try_element_at(tokens, F.lit(-2)))
    nbytes = ascii_bigint(F.try_element_at(tokens, F.lit(-1)))
    project = F.nullif(F.btrim(F.try_element_at(tokens, F.lit(1)), F.lit('"')), F.lit(""))
    page = F.array_join(F.slice(tokens, F.lit(2), F.greatest(count - 3, F.lit(0))), " ")
    reason = F.when(count < 4, F.lit(TOO_FEW_FIELDS)).when(views.isNull() | nbytes.isNull(), F.lit(BAD_INTEGER))
    return {"project": project, "page": page, "views": views, "bytes": nbytes, "reason": reason}


def parse_lines(texts: DataFrame) -> DataFrame:
    """Parse trimmed lines into records, keeping everything later stages need.

    Output columns: ``source_file, line_pos, line_number`` (as far as the lines have them), ``text, is_json, project, page,
    views, bytes, reject_reason, raw`` (the record as a VARIANT object, null
    for rejects) and ``has_project, has_page, has_views, has_bytes`` (key
    presence: a text record has all four keys).

    A line that is exactly one JSON value is a JSON record: objects are
    accepted, anything else is rejected ``not_object``.  Other lines follow the
    text rule: at least four white-space separated tokens, the last two
    optionally signed ASCII integers within BIGINT.  Each line is split and
    parsed once.
    """
    text = F.col("text")
    keep = [name for name in ("source_file", "line_pos", "line_number", "text") if name in texts.columns]
    with J.repeated_keys(texts.sparkSession):
        settled = settle(texts, keep, [split_ws(text).alias("_tokens"), J.wrapped_json(text).alias("_wrapped")])
    staged = settle(settled, [*keep, "_tokens"], [J.single_value(F.col("_wrapped")).alias("_value")])
    v = F.col("_value")
    is_json = v.isNotNull()
    is_obj = is_json & F.startswith(text, F.lit("{"))
    t = _text_record(F.col("_tokens"))
    accepted_text = ~is_json & t["reason"].isNull()

    def pick(json_expr: Column, text_expr: Column) -> Column:
        return F.when(is_obj, json_expr).when(accepted_text, text_expr)

    text_raw = F.to_variant_object(
        F.struct(
            t["project"].alias("project"), t["page"].alias("page"), t["views"].alias("views"), t["bytes"].alias("bytes")
        )
    )
    fields = [
        is_json.alias("is_json"),
        pick(J.string_field(v, "project"), t["project"]).alias("project"),
        pick(J.string_field(v, "page"), t["page"]).alias("page"),
        pick(J.integer_field(v, "views"), t["views"]).alias("views"),
        pick(J.integer_field(v, "bytes"), t["bytes"]).alias("bytes"),
        F.when(is_json & ~is_obj, F.lit(NOT_OBJECT)).when(~is_json, t["reason"]).alias("reject_reason"),
        pick(v, text_raw).alias("raw"),
        *[pick(J.has_key(v, f), F.lit(True)).alias(f"has_{f}") for f in FIELDS],
    ]
    return staged.select(*keep, *fields)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Number and parse dump lines in one go (see :func:`parse_lines`)."""
    return parse_lines(number_lines(lines))


def accepted_records(lines: DataFrame, numbered: bool = False) -> DataFrame:
    """Parsed dump lines that became records, with their ``line_number`` if it is asked for.

    Numbering costs a shuffle of the lines, parsing alone needs none.
    """
    parsed = parsed_lines(lines) if numbered else parse_lines(trim_lines(lines))
    return parsed.filter(F.col("reject_reason").isNull())


def parse_pageviews(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: the parsed record, or null fields and a reject reason."""
    return parsed_lines(lines).select(
        "source_file", "line_number", "project", "page", "views", "bytes", "reject_reason"
    )


def parse_rejects(lines: DataFrame, samples: int = 3, sample_chars: int = 100) -> DataFrame:
    """Validation report per dump file: lines read, accepted, rejects by reason, first rejected lines.

    Lines are parsed once.  Counts and first rejects are gathered for each
    block of a file's lines, then for each file from those of its blocks, so
    a file with many rejects never gathers them all.
    """
    parsed = parse_lines(trim_lines(lines))
    reason = F.col("reject_reason")
    rejected = F.when(reason.isNotNull(), F.struct("line_pos", F.substring("text", 1, sample_chars).alias("s")))
    blocks = parsed.groupBy("source_file", F.floor(F.col("line_pos") / BLOCK_LINES)).agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(reason).alias("rejected"),
        *(F.count_if(reason == kind).alias(kind) for kind in (TOO_FEW_FIELDS, BAD_INTEGER, NOT_OBJECT)),
        F.slice(F.array_sort(F.collect_list(rejected)), 1, samples).alias("first"),
    )
    counts = ("lines_read", "rejected", TOO_FEW_FIELDS, BAD_INTEGER, NOT_OBJECT)
    files = blocks.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.slice(F.array_sort(F.flatten(F.collect_list("first"))), 1, samples).alias("first"),
    )
    return files.select(
        "source_file",
        "lines_read",
        (F.col("lines_read") - F.col("rejected")).alias("accepted"),
        *counts[1:],
        F.transform("first", lambda line: line["s"]).alias("samples"),
    )


def head_rows(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` accepted records of each dump file by line number."""
    first = top_k_per_group(accepted_records(lines, numbered=True), ["source_file"], [F.col("line_number").asc()], n)
    return first.select("source_file", "line_number", "project", "page", "views", "bytes")


def encode_messages(records: DataFrame) -> DataFrame:
    """Keyed messages for accepted records: key is the page (or title) text, value the record as JSON.

    The key is the first of the record's ``page`` and ``title`` values that is
    a non-empty JSON string, else null.
    """
    raw = F.col("raw")
    key = F.coalesce(
        F.nullif(J.string_field(raw, "page"), F.lit("")), F.nullif(J.string_field(raw, "title"), F.lit(""))
    )
    place = [name for name in ("source_file", "line_number") if name in records.columns]
    return records.select(*place, key.alias("key"), F.to_json(raw).alias("value"))


# DuckDB reference queries over the dump-line table, used by the test suite.
# White space is the Unicode White_Space set, spelled out for RE2.

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSED_LINES_SQL = f"""
WITH trimmed AS (
  SELECT source_file, line_pos, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS text FROM dump_lines
), numbered AS (
  SELECT source_file, line_pos, row_number() OVER (PARTITION BY source_file ORDER BY line_pos) AS line_number, text
  FROM trimmed WHERE text <> ''
), split AS (
  SELECT *, json_valid(text) AS is_json,
         CASE WHEN json_valid(text) THEN json_type(text) END AS jtype,
         string_split_regex(text, '{_WS}+') AS tok
  FROM numbered
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tok[-2], '[+-]?[0-9]+') THEN TRY_CAST(tok[-2] AS BIGINT) END AS t_views,
    CASE WHEN regexp_full_match(tok[-1], '[+-]?[0-9]+') THEN TRY_CAST(tok[-1] AS BIGINT) END AS t_bytes
  FROM split
), parsed AS (
  SELECT source_file, line_pos, line_number, text, is_json,
    CASE WHEN is_json AND jtype <> 'OBJECT' THEN 'not_object'
         WHEN is_json THEN NULL
         WHEN len(tok) < 4 THEN 'too_few_fields'
         WHEN t_views IS NULL OR t_bytes IS NULL THEN 'bad_integer' END AS reject_reason,
    CASE WHEN jtype = 'OBJECT' THEN
           CASE WHEN json_type(text, '$.project') = 'VARCHAR' THEN json_extract_string(text, '$.project') END
         WHEN NOT is_json THEN NULLIF(trim(tok[1], '"'), '') END AS project,
    CASE WHEN jtype = 'OBJECT' THEN
           CASE WHEN json_type(text, '$.page') = 'VARCHAR' THEN json_extract_string(text, '$.page') END
         WHEN NOT is_json THEN array_to_string(tok[2:len(tok) - 2], ' ') END AS page,
    CASE WHEN jtype = 'OBJECT' THEN
           CASE WHEN json_type(text, '$.views') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.views') AS BIGINT) END
         WHEN NOT is_json THEN t_views END AS views,
    CASE WHEN jtype = 'OBJECT' THEN
           CASE WHEN json_type(text, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '$.bytes') AS BIGINT) END
         WHEN NOT is_json THEN t_bytes END AS bytes,
    CASE WHEN jtype = 'OBJECT' THEN json_exists(text, '$.project') ELSE TRUE END AS has_project,
    CASE WHEN jtype = 'OBJECT' THEN json_exists(text, '$.page') ELSE TRUE END AS has_page,
    CASE WHEN jtype = 'OBJECT' THEN json_exists(text, '$.views') ELSE TRUE END AS has_views,
    CASE WHEN jtype = 'OBJECT' THEN json_exists(text, '$.bytes') ELSE TRUE END AS has_bytes
  FROM typed
), parsed_fields AS (
  SELECT source_file, line_pos, line_number, text, reject_reason,
         CASE WHEN reject_reason IS NULL THEN project END AS project,
         CASE WHEN reject_reason IS NULL THEN page END AS page,
         CASE WHEN reject_reason IS NULL THEN views END AS views,
         CASE WHEN reject_reason IS NULL THEN bytes END AS bytes,
         has_project, has_page, has_views, has_bytes
  FROM parsed
), records AS (
  SELECT * FROM parsed_fields WHERE reject_reason IS NULL
)
"""

NUMBER_LINES_SQL = PARSED_LINES_SQL + """
SELECT source_file, line_pos, CAST(line_number AS BIGINT) AS line_number, text FROM numbered
"""

PARSE_PAGEVIEWS_SQL = PARSED_LINES_SQL + """
SELECT source_file, CAST(line_number AS BIGINT) AS line_number, project, page, views, bytes, reject_reason
FROM parsed_fields
"""

PARSE_REJECTS_SQL = PARSED_LINES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, reject_reason IS NULL ORDER BY line_number) AS rn
  FROM parsed_fields
)
SELECT source_file, count(*) AS lines_read,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reject_reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reject_reason = 'bad_integer') AS bad_integer,
       count(*) FILTER (WHERE reject_reason = 'not_object') AS not_object,
       coalesce(list(substr(text, 1, 100) ORDER BY line_number) FILTER (WHERE reject_reason IS NOT NULL AND rn <= 3), [])
         AS samples
FROM ranked GROUP BY source_file
"""

HEAD_ROWS_SQL = PARSED_LINES_SQL + """
SELECT source_file, CAST(line_number AS BIGINT) AS line_number, project, page, views, bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_number) AS rn FROM records
) WHERE rn <= 20
"""
