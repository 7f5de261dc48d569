"""Quality profiles and totals of accepted pageview records.

All functions take accepted records as produced by
:func:`navstream.operators.parsing.accepted_records`.  Each profile is one
aggregate pass; rankings count records, not views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navstream.functions.numbers import wide_sum
from navstream.functions.ranking import top_k, top_k_per_group
from navstream.operators.navigation import MARKERS, PAGE_FLOW_BALANCE_SQL, page_flow_balance
from navstream.operators.parsing import FIELDS, PARSED_LINES_SQL

_HOUR_OF_FILE = r"pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})"


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


def field_completeness(records: DataFrame) -> DataFrame:
    """Share of records that carry each of the four keys (a null value still counts as present)."""
    counts = records.agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col(f"has_{f}")).alias(f) for f in FIELDS]
    )
    long = counts.unpivot("records", list(FIELDS), "field", "present")
    return long.select(
        "field", "records", F.col("present").cast("bigint").alias("present"), _pct(F.col("present"), F.col("records")).alias("pct")
    )


def profile_totals(records: DataFrame) -> DataFrame:
    """Record count, sum of integer bytes (null if outside BIGINT), and that sum divided by all records."""
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(wide_sum("bytes"), F.lit(0)).alias("_bytes"),
    ).select(
        "records",
        F.col("_bytes").try_cast("bigint").alias("bytes_sum"),
        F.try_divide(F.col("_bytes").cast("double"), F.nullif(F.col("records"), F.lit(0))).alias("avg_bytes"),
    )


def profile_by_file(records: DataFrame) -> DataFrame:
    """Per dump file: records, key completeness percentages and mean integer bytes over all records."""
    agg = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f"has_{f}")).alias(f"_{f}") for f in FIELDS],
        wide_sum("bytes").alias("_bytes_sum"),
    )
    return agg.select(
        "source_file",
        "records",
        *[_pct(F.col(f"_{f}"), F.col("records")).alias(f"pct_{f}") for f in FIELDS],
        (F.coalesce(F.col("_bytes_sum"), F.lit(0)).cast("double") / F.col("records")).alias("avg_bytes"),
    )


def profile_top_projects(records: DataFrame, k: int = 5) -> DataFrame:
    """Projects with the most records; a null project is its own group."""
    counts = records.groupBy("project").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("project").asc_nulls_last()]
    return top_k(counts, order, k).select("rank", "project", "records")


def profile_top_pages(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent page values; a null page can take a slot and is then removed."""
    counts = records.groupBy("page").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("page").asc_nulls_last()]
    return top_k(counts, order, k).filter(F.col("page").isNotNull()).select("rank", "page", "records")


def file_hour(source_file: Column) -> Column:
    """The UTC start of the hour named in a dump file name ``pageviews-YYYYMMDD-HH0000...``."""
    part = [F.regexp_extract(source_file, _HOUR_OF_FILE, i).try_cast("int") for i in range(1, 5)]
    return F.try_make_timestamp(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0), F.lit("UTC"))


def project_hour_totals(records: DataFrame) -> DataFrame:
    """Records, views and bytes per (hour of the dump file, project); a sum outside BIGINT is null."""
    return records.groupBy(file_hour(F.col("source_file")).alias("hour"), "project").agg(
        F.count(F.lit(1)).alias("records"),
        *(F.coalesce(wide_sum(name), F.lit(0)).try_cast("bigint").alias(name) for name in ("views", "bytes")),
    )


def top_pages_per_project(records: DataFrame, k: int = 5) -> DataFrame:
    """For each project, the ``k`` pages with the most views; a sum outside BIGINT ranks by its size and is null."""
    sums = (
        records.filter(F.col("project").isNotNull() & F.col("page").isNotNull())
        .groupBy("project", "page")
        .agg(F.coalesce(wide_sum("views"), F.lit(0)).alias("views"))
    )
    ranked = top_k_per_group(sums, ["project"], [F.col("views").desc(), F.col("page").asc()], k)
    return ranked.select("project", "rank", "page", F.col("views").try_cast("bigint").alias("views"))


def trending_pages(records: DataFrame, k: int = 10) -> DataFrame:
    """For each dump hour, the ``k`` pages whose views rose most since the dump hour before.

    The lines are parsed and summed once.  Each hour's totals are used twice, as that hour's views and as the earlier
    views of the next one, so both meet in one aggregate without a join of pages.
    """
    named = records.filter(F.col("project").isNotNull() & F.col("page").isNotNull())
    hour = file_hour(F.col("source_file")).alias("hour")
    totals = named.groupBy(hour, "project", "page").agg(F.coalesce(wide_sum("views"), F.lit(0)).alias("n"))
    totals = totals.filter(F.col("hour").isNotNull()).checkpoint()
    by_time = Window.orderBy("hour")  # one row per hour
    hours = totals.select("hour").distinct().select(
        "hour", F.lag("hour").over(by_time).alias("previous_hour"), F.lead("hour").over(by_time).alias("next_hour")
    )
    hours = F.broadcast(hours)
    none = F.lit(0).cast("decimal(38,0)")
    now = F.struct("hour", F.col("n").alias("views"), none.alias("previous_views"))
    later = F.struct(F.col("next_hour").alias("hour"), none.alias("views"), F.col("n").alias("previous_views"))
    sides = totals.join(hours, "hour").select("project", "page", F.inline(F.array(now, later)))
    both = sides.groupBy("hour", "project", "page").agg(
        F.sum("views").alias("views"), F.sum("previous_views").alias("previous_views")
    )
    rising = both.withColumn("gain", F.col("views") - F.col("previous_views")).filter("gain > 0")
    compared = rising.join(hours.filter(F.col("previous_hour").isNotNull()).select("hour", "previous_hour"), "hour")
    ranked = top_k_per_group(compared, ["hour"], [F.col("gain").desc(), F.col("project").asc(), F.col("page").asc()], k)
    counts = [F.col(c).try_cast("bigint").alias(c) for c in ("views", "previous_views", "gain")]
    return ranked.select("hour", "rank", "project", "page", "previous_hour", *counts)


def page_traffic_report(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Per page, views from the dumps beside readers' moves, to find pages read much but seldom reached from others.

    Views that sum to more than BIGINT holds are null.
    """
    viewed = records.filter(F.col("page").isNotNull() & ~F.col("page").isin(*MARKERS))
    views = viewed.groupBy("page").agg(F.coalesce(wide_sum("views"), F.lit(0)).alias("views"))
    moves = page_flow_balance(edges).select("page", "inbound", "entries", "exits")
    counts = [F.coalesce(c, F.lit(0)).try_cast("bigint").alias(c) for c in ("views", "inbound", "entries", "exits")]
    return views.join(moves, "page", "full").select(
        "page", *counts, F.when(F.col("inbound") != 0, F.col("entries").cast("double") / F.col("inbound")).alias("entry_share")
    )


# DuckDB reference queries, built on the parse query of the dump-line table.

FIELD_COMPLETENESS_SQL = PARSED_LINES_SQL + """
, c AS (
  SELECT count(*) AS records, count(*) FILTER (WHERE has_project) AS project, count(*) FILTER (WHERE has_page) AS page,
         count(*) FILTER (WHERE has_views) AS views, count(*) FILTER (WHERE has_bytes) AS bytes
  FROM records
)
SELECT field, records, present, CASE WHEN records > 0 THEN 100.0 * present / records ELSE 0.0 END AS pct
FROM (
  SELECT 'project' AS field, records, project AS present FROM c UNION ALL
  SELECT 'page', records, page FROM c UNION ALL
  SELECT 'views', records, views FROM c UNION ALL
  SELECT 'bytes', records, bytes FROM c
)
"""

PROFILE_TOTALS_SQL = PARSED_LINES_SQL + """
SELECT count(*) AS records, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_sum,
       CASE WHEN count(*) > 0 THEN coalesce(sum(bytes), 0) / count(*) END AS avg_bytes
FROM records
"""

PROFILE_DUMP_SQL = PARSED_LINES_SQL + """
SELECT source_file, count(*) AS records,
       100.0 * count(*) FILTER (WHERE has_project) / count(*) AS pct_project,
       100.0 * count(*) FILTER (WHERE has_page) / count(*) AS pct_page,
       100.0 * count(*) FILTER (WHERE has_views) / count(*) AS pct_views,
       100.0 * count(*) FILTER (WHERE has_bytes) / count(*) AS pct_bytes,
       CAST(coalesce(sum(bytes), 0) AS DOUBLE) / count(*) AS avg_bytes
FROM records GROUP BY source_file
"""

PROFILE_TOP_PROJECTS_SQL = PARSED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, project NULLS LAST) AS INTEGER) AS rank, project, records
FROM (SELECT project, count(*) AS records FROM records GROUP BY project)
ORDER BY rank LIMIT 5
"""

PROFILE_TOP_PAGES_SQL = PARSED_LINES_SQL + """
SELECT rank, page, records FROM (
  SELECT CAST(row_number() OVER (ORDER BY records DESC, page NULLS LAST) AS INTEGER) AS rank, page, records
  FROM (SELECT page, count(*) AS records FROM records GROUP BY page)
  ORDER BY rank LIMIT 10
) WHERE page IS NOT NULL
"""

PROJECT_HOUR_TOTALS_SQL = PARSED_LINES_SQL + """
SELECT make_timestamp(CAST(substr(regexp_extract(source_file, 'pageviews-(\\d{8})-(\\d{2})', 1), 1, 4) AS BIGINT),
                      CAST(substr(regexp_extract(source_file, 'pageviews-(\\d{8})-(\\d{2})', 1), 5, 2) AS BIGINT),
                      CAST(substr(regexp_extract(source_file, 'pageviews-(\\d{8})-(\\d{2})', 1), 7, 2) AS BIGINT),
                      CAST(regexp_extract(source_file, 'pageviews-(\\d{8})-(\\d{2})', 2) AS BIGINT), 0, 0) AS hour,
       project, count(*) AS records, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM records GROUP BY ALL
"""

TOP_PAGES_PER_PROJECT_SQL = PARSED_LINES_SQL + """
SELECT project, rank, page, views FROM (
  SELECT project, CAST(row_number() OVER (PARTITION BY project ORDER BY views DESC, page) AS INTEGER) AS rank, page, views
  FROM (SELECT project, page, CAST(coalesce(sum(views), 0) AS BIGINT) AS views FROM records
        WHERE project IS NOT NULL AND page IS NOT NULL GROUP BY project, page)
) WHERE rank <= 5
"""

PROJECT_PAGE_HOURS_SQL = PARSED_LINES_SQL + """
SELECT strptime(regexp_extract(source_file, 'pageviews-(\\d{8}-\\d{2})', 1), '%Y%m%d-%H') AS hour, project, page,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views
FROM records WHERE project IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""

TRENDING_PAGES_SQL = f"""
WITH totals AS ({PROJECT_PAGE_HOURS_SQL}),
hours AS (SELECT hour, lag(hour) OVER (ORDER BY hour) AS previous_hour FROM (SELECT DISTINCT hour FROM totals)),
gains AS (
  SELECT h.hour, t.project, t.page, h.previous_hour, t.views, coalesce(p.views, 0) AS previous_views,
         t.views - coalesce(p.views, 0) AS gain
  FROM hours h JOIN totals t ON t.hour = h.hour
  LEFT JOIN totals p ON p.hour = h.previous_hour AND p.project = t.project AND p.page = t.page
  WHERE h.previous_hour IS NOT NULL
)
SELECT hour, rank, project, page, previous_hour, views, previous_views, gain FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY gain DESC, project, page) AS INTEGER) AS rank
  FROM gains WHERE gain > 0
) WHERE rank <= 10
"""

PAGE_TRAFFIC_REPORT_SQL = f"""
WITH viewed AS (
  SELECT page, CAST(coalesce(sum(views), 0) AS BIGINT) AS views FROM ({PARSED_LINES_SQL} SELECT page, views FROM records)
  WHERE page IS NOT NULL AND page NOT IN ('other-search', 'other-empty', 'other-external', 'other-internal', 'other-other')
  GROUP BY page
), moves AS ({PAGE_FLOW_BALANCE_SQL})
SELECT page, coalesce(views, 0), coalesce(inbound, 0), coalesce(entries, 0), coalesce(exits, 0),
       CASE WHEN inbound <> 0 THEN CAST(entries AS DOUBLE) / inbound END AS entry_share
FROM viewed FULL JOIN moves USING (page)
"""
