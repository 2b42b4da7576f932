"""Main text of web pages. The pages are made up for the tests."""

import random

import numpy as np

from retailstar.llm import page_text


def blocks(html):
    return page_text.page_blocks(html)[1]


def test_an_article_is_taken_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head>
        <body class="ad"><header><p>Site</p></header><nav><li>Menu</nav><!-- <article>no -->
        <article id="story"><header><h1>Fish &amp; chips</h1></header><p>one<br>two\n three<p><b>four <i>4</b>
        <div class="cookie-notice">Accept?</div><ul><li>five<li>six</ul><form>Name <input></form>
        <table><tr><td>a<td>b</table><aside>Also read</aside><p hidden>secret</p>&lt;seven&gt; &euro;8
        <footer>Share</footer></article><article class="comment"><p>First!</p></article>
        <div class="sidebar">Links</div><footer>&copy; us</footer></body></html>"""
    assert page_text.page_blocks(page) == (
        True, ["Fish & chips", "one two three", "four 4", "five", "six", "a", "b", "<seven> €8"])


def test_broken_markup_loses_no_text():
    assert blocks("<article><p>one <b>two<p>three < 4 & 5 &am") == ["one two", "three < 4 & 5 &am"]
    assert blocks("</div></p>plain<a href='x>y'>link</a><a title=\"open>end") == ["plainlinkend"]
    assert blocks("<p>a<script>never closed") == ["a"]
    assert [blocks(x) for x in (None, "", " \n", "<p> </p>", "<nav>only</nav>")] == [[]] * 5
    assert len(blocks("<p>" + "<b>x " * 50_000)[0]) == 99_999


def test_common_lines_are_a_longest_common_subsequence():
    def brute(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    for seed in range(200):
        draw = random.Random(seed)
        a, b = ([draw.randrange(1 + seed % 9) for _ in range(draw.randrange(12))] for _ in range(2))
        shared = page_text.common_lines(np.array(a, int), np.array(b, int))
        kept = [x for x, y in zip(a, shared) if y]
        left = iter(b)
        assert len(kept) == brute(a, b) and all(x in left for x in kept)


def test_pages_without_an_article_lose_the_lines_of_their_neighbours(folder, spark):
    def page(*lines):
        return "".join(f"<div>{x}</div>" for x in ("Shop news", *lines, "Write to us"))

    long = [f"This is the {i}th story, told at length." for i in range(4)]
    rows = [
        (1, "http://shop.test/news/1?x=9", page(long[0], "Short one"), "kept"),
        (2, "http://shop.test/news/2", page(long[1], "By us"), "kept"),
        (3, "http://shop.test/news/3", page(long[2]), None),
        (4, "http://shop.test/news/3#top", page(long[2]), None),  # a copy keeps its story
        (5, "http://SHOP.test/news/4", page(long[3]), None),
        (6, "http://other.test/", page("Alone"), None),
        (7, None, page("No address"), None),
        (7, None, page("No address"), None),
        (8, "http://shop.test/news/5", None, None),
        (9, "http://shop.test/news/2b", f"<article>{page('Marked')}</article>", None),
    ]
    source = folder(pages=(rows, "page_id long, url string, html string, text string"))
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_text.page_texts(spark, source).collect())
    alone = "Shop news\n\n{}\n\nWrite to us".format
    want = [(1, f"{long[0]}\n\nShort one"), (2, f"{long[1]}\n\nBy us"), (3, long[2]), (4, long[2]), (5, long[3]),
            (6, alone("Alone")), (7, alone("No address")), (7, alone("No address")), (8, ""), (9, alone("Marked"))]
    assert got == [(i, text, len(text)) for i, text in want]
    # A column that shares a name with the result stays readable.
    table = spark.read.parquet(f"{source}/pages.parquet")
    assert {r.page.text for r in page_text.main_text(table).collect()} == {"kept", None}
    assert page_text.main_text(table.where("false")).count() == 0


def test_neighbours_tell_which_marked_article_is_the_page_s_own(folder, spark):
    teaser = "<article><h2>Most read</h2><p>A teaser on every page</p></article>"
    rows = [(i, f"http://shop.test/news/{i}", f"{teaser}<p>Site</p><article><h1>Story {i}, which is told at length</h1>"
             f"<p>As we said</p></article>") for i in range(3)]
    rows.append((3, "http://alone.test/", teaser))
    source = folder(pages=(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in page_text.page_texts(spark, source).collect()}
    assert got == {i: f"Story {i}, which is told at length\n\nAs we said" for i in range(3)} | {
        3: "Most read\n\nA teaser on every page"}
