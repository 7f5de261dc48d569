"""Navigation reports over page-to-page move counts (the edge table).

An edge row is ``(prev, curr, type, n)``: ``n`` readers moved from ``prev`` to
``curr``.  ``prev`` may be one of four entry referrers (a reader arriving from
outside) and ``curr`` may be the exit marker (a reader leaving).  Titles are
literal text and compare byte-wise.

Every report here is one scan of the edges, a partial (map-side) aggregate,
one shuffle on the grouping key and, for rankings, a distributed top-k.
Funnels join only the page pairs they name, so the edge side is cut to those
pairs before it is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navstream.functions.ranking import top_k, top_k_per_group

# The referrer markers that mean a reader entered the site from outside.
ENTRY_REFERRERS = ("other-search", "other-empty", "other-external", "other-internal")
# The marker that means a reader left the site (as curr), or came from an unknown place (as prev).
EXIT_MARKER = "other-other"
MARKERS = ENTRY_REFERRERS + (EXIT_MARKER,)
# Pages that a funnel read names to the scan; each is compared with the bounds of every part of the table.
MOST_FILTERED_PAGES = 200


def _desc_then(total: str, *keys: str) -> list[Column]:
    return [F.col(total).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_entries(edges: DataFrame, k: int | None = 15, referrers: Sequence[str] = ENTRY_REFERRERS) -> DataFrame:
    """Pages readers most often enter from outside: sum ``n`` by ``curr`` over entry edges."""
    totals = (
        edges.filter(F.col("prev").isin(*referrers) & F.col("curr").isNotNull())
        .groupBy("curr")
        .agg(F.sum("n").alias("n"))
    )
    return top_k(totals, _desc_then("n", "curr"), k).select("rank", "curr", "n")


def top_transitions(edges: DataFrame, k: int | None = 20) -> DataFrame:
    """The heaviest edge rows as they stand, entry and exit edges included."""
    ranked = top_k(edges.select("prev", "curr", "type", "n"), _desc_then("n", "prev", "curr", "type"), k)
    return ranked.select("rank", "prev", "curr", "type", "n")


def top_dropoffs(edges: DataFrame, k: int | None = 15, exit_marker: str = EXIT_MARKER) -> DataFrame:
    """Pages whose readers most often leave: sum ``n`` by ``prev`` over edges into the exit marker."""
    totals = (
        edges.filter((F.col("curr") == exit_marker) & F.col("prev").isNotNull())
        .groupBy("prev")
        .agg(F.sum("n").alias("n"))
    )
    return top_k(totals, _desc_then("n", "prev"), k).select("rank", "prev", "n")


def candidate_pages(edges: DataFrame, k: int | None = 1000) -> DataFrame:
    """Pages ranked by all inbound moves (the funnel picker's list); the exit marker is kept."""
    totals = edges.filter(F.col("curr").isNotNull()).groupBy("curr").agg(F.sum("n").alias("n"))
    return top_k(totals, _desc_then("n", "curr"), k).select("rank", "curr", "n")


def top_entries_by_referrer(
    edges: DataFrame, k: int = 10, referrers: Sequence[str] = ENTRY_REFERRERS
) -> DataFrame:
    """For each entry referrer, the ``k`` pages it sends most readers to."""
    totals = (
        edges.filter(F.col("prev").isin(*referrers) & F.col("curr").isNotNull())
        .groupBy(F.col("prev").alias("referrer"), "curr")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k_per_group(totals, ["referrer"], _desc_then("n", "curr"), k)
    return ranked.select("referrer", "rank", "curr", "n")


def top_next_pages(edges: DataFrame, k: int = 5, markers: Sequence[str] = MARKERS) -> DataFrame:
    """For each page, the ``k`` destinations readers most often move to next, exit included."""
    totals = (
        edges.filter(F.col("prev").isNotNull() & F.col("curr").isNotNull() & ~F.col("prev").isin(*markers))
        .groupBy(F.col("prev").alias("page"), F.col("curr").alias("next_page"))
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k_per_group(totals, ["page"], _desc_then("n", "next_page"), k)
    return ranked.select("page", "rank", "next_page", "n")


def edge_summary(edges: DataFrame) -> DataFrame:
    """Edges, distinct target pages, distinct referrers and total moves, in one row."""
    return edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_distinct("curr").alias("pages"),
        F.count_distinct("prev").alias("referrers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transitions"),
    )


def edge_type_totals(edges: DataFrame) -> DataFrame:
    """Edges, moves, distinct referrers and distinct targets per edge type (null type is a group)."""
    return edges.groupBy("type").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("n").alias("transitions"),
        F.count_distinct("prev").alias("referrers"),
        F.count_distinct("curr").alias("pages"),
    )


def page_flow_balance(
    edges: DataFrame, referrers: Sequence[str] = ENTRY_REFERRERS, exit_marker: str = EXIT_MARKER
) -> DataFrame:
    """Per page: moves in, entries from outside, moves on to pages, exits and the exit rate.

    Each edge contributes to its target's inbound side and its source's
    outbound side; both contributions come from one scan and meet in one
    aggregate keyed by page.
    """
    markers = tuple(referrers) + (exit_marker,)
    zero = F.lit(0).cast("bigint")
    n = F.col("n")
    into = F.struct(
        F.col("curr").alias("page"),
        n.alias("inbound"),
        F.when(F.col("prev").isin(*referrers), n).otherwise(zero).alias("entries"),
        zero.alias("outbound"),
        zero.alias("exits"),
    )
    out_of = F.struct(
        F.col("prev").alias("page"),
        zero.alias("inbound"),
        zero.alias("entries"),
        F.when(F.col("curr").isNotNull() & ~F.col("curr").isin(*markers), n).otherwise(zero).alias("outbound"),
        F.when(F.col("curr") == exit_marker, n).otherwise(zero).alias("exits"),
    )
    sides = edges.select(F.explode(F.array(into, out_of)).alias("s")).select("s.*")
    totals = (
        sides.filter(F.col("page").isNotNull() & ~F.col("page").isin(*markers))
        .groupBy("page")
        .agg(*[F.sum(c).alias(c) for c in ("inbound", "entries", "outbound", "exits")])
    )
    return totals.withColumn(
        "exit_rate", F.when(F.col("inbound") != 0, F.col("exits").cast("double") / F.col("inbound"))
    )


def funnel_hops(funnels: DataFrame) -> DataFrame:
    """One row per consecutive pair of a funnel's steps: (funnel_id, step, from_page, to_page)."""
    return (
        funnels.filter(F.size("steps") >= 2)
        .select("funnel_id", "steps", F.explode(F.sequence(F.lit(1), F.size("steps") - 1)).alias("step"))
        .select(
            "funnel_id",
            F.col("step").cast("int").alias("step"),
            F.element_at("steps", F.col("step")).alias("from_page"),
            F.element_at("steps", F.col("step") + 1).alias("to_page"),
        )
    )


def hop_counts(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """Attach ``transitions`` (sum of ``n`` over all types for the exact pair) to each hop row.

    The edges are first cut to the distinct pairs the hops name (a semi
    join), then summed per pair, then joined back; a repeated hop reads the
    same sum and is never multiplied.  Missing pairs give 0.
    """
    pairs = hops.select(F.col("from_page").alias("prev"), F.col("to_page").alias("curr")).distinct()
    sums = (
        edges.join(pairs, ["prev", "curr"], "left_semi")
        .groupBy("prev", "curr")
        .agg(F.sum("n").alias("transitions"))
    )
    joined = hops.join(
        sums,
        (hops["from_page"] == sums["prev"]) & (hops["to_page"] == sums["curr"]),
        "left",
    )
    return joined.select(*hops.columns, F.coalesce(sums["transitions"], F.lit(0)).cast("bigint").alias("transitions"))


def leaving_pages(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """The edges that leave a page named by the hops, as a filter that the scan can use to skip the others.

    With more than ``MOST_FILTERED_PAGES`` pages, all edges.
    """
    pages = [row.from_page for row in hops.select("from_page").distinct().limit(MOST_FILTERED_PAGES + 1).collect()]
    if len(pages) > MOST_FILTERED_PAGES:
        return edges
    return edges.where(reduce(or_, (F.col("prev") == page for page in pages if page is not None), F.lit(False)))


def funnel_steps(edges: DataFrame, funnels: DataFrame) -> DataFrame:
    """For every saved funnel with two or more steps, the moves between each consecutive pair."""
    hops = funnel_hops(funnels)
    return hop_counts(leaving_pages(edges, hops), hops).select("funnel_id", "step", "from_page", "to_page", "transitions")


def funnel_completions(edges: DataFrame, funnels: DataFrame) -> DataFrame:
    """Bottleneck estimate per funnel: the smallest hop count, 0 for fewer than two steps."""
    smallest = funnel_steps(edges, funnels).groupBy("funnel_id").agg(F.min("transitions").alias("completions"))
    return funnels.select("funnel_id").join(smallest, "funnel_id", "left").select(
        "funnel_id", F.coalesce("completions", F.lit(0)).cast("bigint").alias("completions")
    )


def funnel_dropoffs(edges: DataFrame, funnels: DataFrame) -> DataFrame:
    """Per saved funnel and step: moves on this hop, moves on the previous hop, the drop and the share kept.

    ``dropped`` is the previous hop's moves minus this hop's (negative when a
    hop gains moves, which aggregate counts allow); ``kept`` is this hop's
    moves over the previous hop's, null for the first step or when the
    previous hop has none.  Funnels are small, so the per-funnel window is
    cheap; the edges are only touched through :func:`hop_counts`.
    """
    steps = funnel_steps(edges, funnels)
    previous = F.lag("transitions").over(Window.partitionBy("funnel_id").orderBy("step"))
    return steps.select(
        "funnel_id",
        "step",
        "from_page",
        "to_page",
        "transitions",
        previous.alias("previous"),
    ).select(
        "*",
        (F.col("previous") - F.col("transitions")).alias("dropped"),
        F.when(F.col("previous") > 0, F.col("transitions") / F.col("previous")).alias("kept"),
    )


def default_funnel(edges: DataFrame, steps: int = 3) -> DataFrame:
    """Hops between the top ``steps`` candidate pages in rank order."""
    top = candidate_pages(edges, steps)
    w = Window.orderBy("rank")
    hops = (
        top.select(
            F.col("rank").alias("step"),
            F.col("curr").alias("from_page"),
            F.lead("curr").over(w).alias("to_page"),
            F.lead("rank").over(w).alias("next_rank"),
        )
        .filter(F.col("next_rank").isNotNull())
        .drop("next_rank")
    )
    return hop_counts(edges, hops).select("step", "from_page", "to_page", "transitions")


def distinct_pages_approx(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct titles in ``prev`` or ``curr`` (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; 0.005 keeps the
    estimate well inside 2% of the exact count.  The sketch is merged
    map-side, so the job never shuffles the titles themselves.
    """
    titles = edges.select(F.explode(F.array("prev", "curr")).alias("title"))
    return titles.agg(F.approx_count_distinct("title", rsd).cast("double").alias("pages_estimate"))


# DuckDB reference queries over the edge table, used by the test suite.

TOP_ENTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, curr) AS INTEGER) AS rank, curr, n
FROM (SELECT curr, CAST(sum(n) AS BIGINT) AS n FROM nav_edges
      WHERE prev IN ('other-search','other-empty','other-external','other-internal') AND curr IS NOT NULL
      GROUP BY curr)
ORDER BY n DESC, curr LIMIT 15
"""

TOP_TRANSITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, prev NULLS LAST, curr NULLS LAST, type NULLS LAST) AS INTEGER) AS rank,
       prev, curr, type, n
FROM nav_edges ORDER BY rank LIMIT 20
"""

TOP_DROPOFFS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, prev) AS INTEGER) AS rank, prev, n
FROM (SELECT prev, CAST(sum(n) AS BIGINT) AS n FROM nav_edges
      WHERE curr = 'other-other' AND prev IS NOT NULL GROUP BY prev)
ORDER BY rank LIMIT 15
"""

CANDIDATE_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, curr) AS INTEGER) AS rank, curr, n
FROM (SELECT curr, CAST(sum(n) AS BIGINT) AS n FROM nav_edges WHERE curr IS NOT NULL GROUP BY curr)
ORDER BY rank LIMIT 1000
"""

TOP_ENTRIES_BY_REFERRER_SQL = """
SELECT referrer, rank, curr, n FROM (
  SELECT referrer, CAST(row_number() OVER (PARTITION BY referrer ORDER BY n DESC, curr) AS INTEGER) AS rank, curr, n
  FROM (SELECT prev AS referrer, curr, CAST(sum(n) AS BIGINT) AS n FROM nav_edges
        WHERE prev IN ('other-search','other-empty','other-external','other-internal') AND curr IS NOT NULL
        GROUP BY prev, curr))
WHERE rank <= 10
"""

TOP_NEXT_PAGES_SQL = """
SELECT page, rank, next_page, n FROM (
  SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY n DESC, next_page) AS INTEGER) AS rank, next_page, n
  FROM (SELECT prev AS page, curr AS next_page, CAST(sum(n) AS BIGINT) AS n FROM nav_edges
        WHERE prev IS NOT NULL AND curr IS NOT NULL
          AND prev NOT IN ('other-search','other-empty','other-external','other-internal','other-other')
        GROUP BY prev, curr))
WHERE rank <= 5
"""

EDGE_SUMMARY_SQL = """
SELECT count(*) AS edges, count(DISTINCT curr) AS pages, count(DISTINCT prev) AS referrers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS transitions
FROM nav_edges
"""

EDGE_TYPE_TOTALS_SQL = """
SELECT type, count(*) AS edges, CAST(sum(n) AS BIGINT) AS transitions,
       count(DISTINCT prev) AS referrers, count(DISTINCT curr) AS pages
FROM nav_edges GROUP BY type
"""

PAGE_FLOW_BALANCE_SQL = """
WITH sides AS (
  SELECT curr AS page, n AS inbound,
         CASE WHEN prev IN ('other-search','other-empty','other-external','other-internal') THEN n ELSE 0 END AS entries,
         0 AS outbound, 0 AS exits
  FROM nav_edges
  UNION ALL
  SELECT prev, 0, 0,
         CASE WHEN curr IS NOT NULL AND curr NOT IN ('other-search','other-empty','other-external','other-internal','other-other')
              THEN n ELSE 0 END,
         CASE WHEN curr = 'other-other' THEN n ELSE 0 END
  FROM nav_edges
)
SELECT page, CAST(sum(inbound) AS BIGINT) AS inbound, CAST(sum(entries) AS BIGINT) AS entries,
       CAST(sum(outbound) AS BIGINT) AS outbound, CAST(sum(exits) AS BIGINT) AS exits,
       CASE WHEN sum(inbound) <> 0 THEN CAST(sum(exits) AS DOUBLE) / sum(inbound) END AS exit_rate
FROM sides
WHERE page IS NOT NULL AND page NOT IN ('other-search','other-empty','other-external','other-internal','other-other')
GROUP BY page
"""

FUNNEL_STEPS_SQL = """
WITH hops AS (
  SELECT funnel_id, CAST(i AS INTEGER) AS step, steps[i] AS from_page, steps[i + 1] AS to_page
  FROM (SELECT funnel_id, steps, unnest(range(1, len(steps))) AS i FROM funnels WHERE len(steps) >= 2)
), sums AS (
  SELECT prev, curr, sum(n) AS t FROM nav_edges GROUP BY prev, curr
)
SELECT h.funnel_id, h.step, h.from_page, h.to_page, CAST(coalesce(s.t, 0) AS BIGINT) AS transitions
FROM hops h LEFT JOIN sums s ON s.prev = h.from_page AND s.curr = h.to_page
"""

FUNNEL_COMPLETIONS_SQL = """
WITH hops AS (
  SELECT funnel_id, steps[i] AS from_page, steps[i + 1] AS to_page
  FROM (SELECT funnel_id, steps, unnest(range(1, len(steps))) AS i FROM funnels WHERE len(steps) >= 2)
), sums AS (
  SELECT prev, curr, sum(n) AS t FROM nav_edges GROUP BY prev, curr
), per AS (
  SELECT h.funnel_id, min(coalesce(s.t, 0)) AS c
  FROM hops h LEFT JOIN sums s ON s.prev = h.from_page AND s.curr = h.to_page GROUP BY h.funnel_id
)
SELECT f.funnel_id, CAST(coalesce(per.c, 0) AS BIGINT) AS completions
FROM funnels f LEFT JOIN per ON per.funnel_id = f.funnel_id
"""

FUNNEL_DROPOFFS_SQL = """
WITH hops AS (
  SELECT funnel_id, CAST(i AS INTEGER) AS step, steps[i] AS from_page, steps[i + 1] AS to_page
  FROM (SELECT funnel_id, steps, unnest(range(1, len(steps))) AS i FROM funnels WHERE len(steps) >= 2)
), sums AS (
  SELECT prev, curr, sum(n) AS t FROM nav_edges GROUP BY prev, curr
), counted AS (
  SELECT h.funnel_id, h.step, h.from_page, h.to_page, CAST(coalesce(s.t, 0) AS BIGINT) AS transitions
  FROM hops h LEFT JOIN sums s ON s.prev = h.from_page AND s.curr = h.to_page
), lagged AS (
  SELECT *, lag(transitions) OVER (PARTITION BY funnel_id ORDER BY step) AS previous FROM counted
)
SELECT funnel_id, step, from_page, to_page, transitions, previous, previous - transitions AS dropped,
       CASE WHEN previous > 0 THEN transitions / previous END AS kept
FROM lagged
"""

DEFAULT_FUNNEL_SQL = """
WITH cand AS (
  SELECT curr, row_number() OVER (ORDER BY n DESC, curr) AS rank
  FROM (SELECT curr, sum(n) AS n FROM nav_edges WHERE curr IS NOT NULL GROUP BY curr)
  ORDER BY rank LIMIT 3
), hops AS (
  SELECT a.rank AS step, a.curr AS from_page, b.curr AS to_page FROM cand a JOIN cand b ON b.rank = a.rank + 1
), sums AS (
  SELECT prev, curr, sum(n) AS t FROM nav_edges GROUP BY prev, curr
)
SELECT CAST(h.step AS INTEGER) AS step, h.from_page, h.to_page, CAST(coalesce(s.t, 0) AS BIGINT) AS transitions
FROM hops h LEFT JOIN sums s ON s.prev = h.from_page AND s.curr = h.to_page
"""
