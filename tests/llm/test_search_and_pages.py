"""Top-k search against brute force, and main texts of small invented pages."""

import random
import time

import pytest

from flowmetrics.llm import top_k_search
from flowmetrics.llm.main_text import extract, main_text
from flowmetrics.llm.top_k_search import top_k, whole_numbers


@pytest.mark.parametrize("vector_block, query_block, part_blocks", [(4096, 512, 8), (32, 3, 1)])
def test_search_equals_brute_force(spark, monkeypatch, vector_block, query_block, part_blocks):
    monkeypatch.setattr(top_k_search, "VECTOR_BLOCK", vector_block)
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(top_k_search, "PART_BLOCKS", part_blocks)
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 0.3 if i % 3 else 0.01) for _ in range(8)]) for i in range(400)] + [(400, [0.1] * 3), (450, [0.2] * 3)]
    rows += [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, [])]
    vectors = whole_numbers(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, block int"))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows[:402]}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    got = top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_of_ties_missing_ids_and_nothing(spark):
    schema = "vec_id long, vector array<long>"
    vectors = spark.createDataFrame([(i, [1, 2]) for i in range(9, 0, -1)] + [(None, [9, 9]), (3, [1, 2])], schema)
    queries = vectors.filter("vec_id IS NULL OR vec_id = 1")
    assert sorted(map(tuple, top_k(vectors, queries, 4).collect())) == [(1, 1, 2, 5), (1, 2, 3, 5), (1, 3, 3, 5), (1, 4, 4, 5)]
    nothing = spark.createDataFrame([], schema)
    assert top_k(nothing, queries).count() == top_k(vectors, nothing).count() == top_k(nothing, nothing).count() == 0


def test_article_without_what_surrounds_it():
    page = """<html><head><title>no</title></head><body class="with-sidebar"><header>Site</header><nav><a href=a>Menu</a></nav>
      <div id=page><div class="post"><h2>Title &amp;&nbsp;more</h2><div><p>A first  <b>long</b>
      text with <a href=x>a link</a>.<p>And a second one, as long as that.</div><ul><li>One<li>Two</ul>
      <div class="comments">Nice!</div></div><aside>Other news</aside></div><form>Name</form><script>"</p>"</script>
      <div class="cookie-notice">We use cookies</div><footer>&copy; all of us, for ever and ever and ever</footer>"""
    assert main_text(page).split("\n") == ["Title & more", "A first long text with a link.", "And a second one, as long as that.", "One", "Two"]


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (None, "u", "plain < text"), (2, "u", "<p>a<!-- b"), (3, "u", "<div " * 2000), (4, "u", "</p></div>x<br>y")]
    got = extract(spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url) for r in got] == [p[:2] for p in pages]
    assert [r.text for r in got][:4] + [got[5].text] == ["", "", "plain < text", "a", "x y"]


def test_embedded_elements_do_not_cut_the_article():
    page = """<body><article><p>Before <svg viewBox="0 0 1 1"/> the <svg><title/><path d=""/></svg>icon and <math/>all
      <noscript><p>No script</p></noscript>of it.</p><div><video src=x></div><p>After the film.</p></article>"""
    assert main_text(page).split("\n") == ["Before the icon and all of it.", "After the film."]


def test_titles_in_ids_and_classes_stay_in_the_article():
    page = """<body><article><div class="post-header"><h1>Title</h1></div><h2 id="related-work">Related work</h2><p>Some text.</p>
      <section id="social-security"><h3 class="ad-hoc">Pensions</h3><p>More text.</p></section>
      <div class="related-posts">Others</div><div id="comments">Nice!</div><section class="share">Send</section></article>"""
    assert main_text(page).split("\n") == ["Title", "Related work", "Some text.", "Pensions", "More text."]


@pytest.mark.parametrize("name", ["post", "content-sidebar-wrap", "post has-comments", "container with-sidebar", "page-header-fixed", "header-fixed", "comments"])
def test_wrappers_named_after_what_they_hold(name):
    page = f"""<body><div class="site-header">A site</div><div class="{name}"><div><h1>Title</h1><p>A first paragraph of some length.</p>
      <p>And a second one, of about the same length.</p></div><div class="sidebar">Other news</div></div><div id="footer">All rights reserved</div></body>"""
    assert main_text(page).split("\n") == ["Title", "A first paragraph of some length.", "And a second one, of about the same length."]


@pytest.mark.parametrize("page", ["<a " * 700_000, "<div>" * 200_000 + "deep", "<p>x" * 300_000, "<b>" * 200_000 + "</i>" * 200_000, "<!-- " * 300_000, "x < y " * 200_000, "x > " + "<a " * 300_000 + "<!--"])
def test_long_odd_pages_take_linear_time(page):
    began = time.monotonic()
    main_text(page)
    assert time.monotonic() - began < 30


def test_an_advert_longer_than_the_article():
    page = """<body><div class="ad">Buy this now, it is the best of all things that you can buy.</div>
      <div class="sidebar-left wide"><article><p>A short article.</p></article></div></body>"""
    assert main_text(page) == "A short article."
