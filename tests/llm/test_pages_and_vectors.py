"""Page extraction on made-up sites and vector search against brute force."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from navstream.llm import html_extract, nearest


def test_articles_without_what_surrounds_them(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body class='with-sidebar'><header>Site</header>"
        "<nav><ul><li>Menu</ul></nav><div class='cookie-notice'>Cookies!</div><article><h1>Head &amp; more</h1><p>One <b>bo</b>ld<br>two"
        "<p>Three &lt;x&gt;<aside>Aside</aside><form>Name<input></form></p><div class='comments'><p>Nice!</p></div></article><footer>&copy; F</footer>"
    )
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (4, "odd", "just < text"), (1, "http://a.example/x", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = sorted((r.page_id, r.text) for r in html_extract.extract_articles(pages).collect())
    assert found == [(1, "Head & more One bold two Three <x>")] * 2 + [(2, ""), (3, ""), (4, "just < text")]
    assert html_extract.extract_articles(pages.limit(0)).count() == 0


def test_text_after_an_inline_element_that_is_apart():
    """Made-up pages: only what such an element holds is left out."""
    pages = {
        '<div><span class="share">Share</span><p>Story</p></div>': "Story",
        '<p>See <a class="related">this</a> for details</p><p>More</p>': "See for details More",
        '<div><span class="ad">Buy <span>one</span> now</span>Story</div>': "Story",
        '<div><article><a class="ad"><div>Buy</a></div><p>Story</p></article></div>': "Story",
        '<p>One <span class="ad">Buy<p>Two': "One Two",
        '<div>One <b>two</b> <i class="x">three</i></span> four</div>': "One two three four",
    }
    assert {html: html_extract.article_of(html, frozenset()) for html in pages} == pages


def test_articles_in_a_layout_that_names_other_parts():
    """Made-up pages: the layout around the article stays, while articles in comments and sidebars go."""
    article = "<article><p>A long story</p></article>"
    beside = '<aside><article>Aside</article></aside><div class="comments"><article>A comment that is far longer than the story</article></div>'
    layouts = [
        '<div class="layout has-sidebar">{}</div>',
        '<div class="layout sidebar-right">{}</div>',
        '<form id="aspnetForm"><nav>Menu</nav><div class="sidebar-layout">{}</div></form>',
        '<main class="with-sidebar">{}</main>',
        '<main class="sidebar-right">{}</main>',
        '<div class="sidebar"><article>Teaser</article></div>{}',
    ]
    for layout in layouts:
        assert html_extract.article_of(layout.format(article + beside), frozenset()) == "A long story", layout
    page = f'<div>A story outside of any article</div><div class="sidebar"><article>Teaser</article></div>{beside}'
    assert html_extract.article_of(page, frozenset()) == "A story outside of any article"


def test_open_heads_and_empty_drawings():
    """Made-up pages: neither an unclosed head nor a self-closed drawing takes the text after it along."""
    pages = [
        "<head><title>T</title><body><p>Story</p>",
        "<head><meta charset=utf-8><title>T</title><script>'<p>no</p>'</script><p>Story</p>",
        "<html><head><title>T</title></head><body><p>Story</p>",
        '<p><svg class="x"/>Story</p><svg><text>no</text></svg>',
        "<p><math/>Story</p>",
    ]
    assert [html_extract.article_of(html, frozenset()) for html in pages] == ["Story"] * len(pages)


def test_sections_named_after_their_subject():
    """Made-up articles: a section goes only if its whole name says that it is something else."""
    article = '<article><p>Story</p><section {}>Section</section></article>'
    for name in ('id="social-history"', 'id="related-work"', 'class="notice-period"', 'class="share-prices"'):
        assert html_extract.article_of(article.format(name), frozenset()) == "Story Section", name
    for name in ('class="share-buttons"', 'class="share prices-2024"', 'id="related-posts"', 'class="ad"', 'role="navigation"'):
        assert html_extract.article_of(article.format(name), frozenset()) == "Story", name


def test_broken_pages_take_time_in_proportion_to_their_length():
    """Made-up pages of up to a megabyte whose tags, quotes or elements never end."""
    n = 50_000
    pages = {
        "<a " * n: "<a " * n,
        "<svg " * n: "<svg " * n,
        '<a ">" ' * n + "'": '" ' * n + "'",
        "<div>" * n + "deep" + "</p>" * n: "deep",
        "<a class=ad>" * n + "<div>" * n + "</a>" * n + "after": "after",
        "<aside><main>" * n + "</main></aside>" * n + "<p>after": "after",
        "<article><p>Story</p>" + "<aside>x" * n: "Story",
    }
    started = time.monotonic()
    for html, text in pages.items():
        assert html_extract.article_of(html, frozenset()) == text.strip(), html[:40]
        html_extract.paths_of(html)
    assert time.monotonic() - started < 60  # hours, if time grew with the square


def test_repeated_branches_of_a_site_are_removed(spark):
    """No element here says what it is; only repetition over the site tells."""
    html = "<body><div class=x1>Buy one get one</div><div class=x2><p>Story {0} of {0}</p><p>More on {0}</p></div><div class=x3>Write to us</div></body>"
    pages = spark.createDataFrame([(i, "https://b.example/p", html.format(i)) for i in range(20)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html_extract.extract_articles(pages).collect()} == {i: f"Story {i} of {i} More on {i}" for i in range(20)}


def test_copies_of_pages_are_no_template(spark):
    """Ten made-up stories in ten copies each: the stories stay, what repeats around them goes."""
    html = "<body><div class=x1>Buy one get one</div><div class=x2><p>Story {0} of {0}</p></div></body>"
    pages = spark.createDataFrame([(i, "https://c.example/p", html.format(i % 10)) for i in range(100)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html_extract.extract_articles(pages).collect()} == {i: f"Story {i % 10} of {i % 10}" for i in range(100)}


def test_recall_of_vector_search(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 3000)] + 0.7 * draw.normal(size=(3000, 16))
    vectors[1000:1900] = vectors[1000]  # many copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (5100, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    assert len(found) == 150 * 20 and (found.query_id != found.vec_id).all()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        assert np.allclose(scores[rows.vec_id], rows.score)
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:20]
        hits += len(set(order) & set(rows.vec_id))
        assert list(rows.sort_values("rank").vec_id) == list(rows.assign(s=-rows.score.round(9)).sort_values(["s", "vec_id"]).vec_id)
    assert hits >= 0.9 * len(found)


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [0.5, 0.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0, 20)
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]


def test_regions_are_searched_in_parts(spark, monkeypatch):
    """Small regions and blocks find what large ones do, and no less than the wanted share."""
    for name, size in (("FIT_VECTORS", 300), ("REGION_ROWS", 100), ("BLOCK_ROWS", 64), ("BLOCK_QUERIES", 16)):
        monkeypatch.setattr(nearest, name, size)
    vectors = np.random.default_rng(6).normal(size=(1500, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5).toPandas()
    assert len(found) == 150 * 5 and not found.duplicated(["query_id", "vec_id"]).any()
    scores = vectors[::10] @ vectors.T
    scores[np.arange(150), np.arange(0, 1500, 10)] = -np.inf
    true = {(10 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:5]}
    assert len(true & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(true)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.5, 0.0])], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0, 20)
    assert [(r["rank"], r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 1.0), (2, 2, 0.5)]
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True), 20).count() == 0
