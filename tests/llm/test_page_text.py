"""Main text of made-up web pages."""

from __future__ import annotations

import random
import time
import tracemalloc

import pyarrow as pa

from zonekit.llm.page_text import _packed, _texts, main_text, own_text, page_lines, shared_lines

DDL = "page_id long, url string, html string, version int"


def texts(as_table, rows):
    return {r.page_id: r.text for r in main_text(as_table([(*row, 1) for row in rows], DDL)).collect()}


def test_article_without_the_page_around_it():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p > b {}</style></head><body class="menu"><header>No</header>
    <script>var t = "<p>No</p>";</script><!-- <p>No</p> --><nav><ul><li>No</ul></nav><div class="ad top">No</div>
    <article><header><h1>One &amp; two</h1></header><p>A <b>bold</b>
      word&#33;<br>Next<p title="a > b">Open<form>No</form><div id="comments"><p>No</div><p>Last&nbsp;one</article>
    <footer>No</footer></body"""
    assert own_text(html, []) == "One & two\nA bold word! Next\nOpen\nLast one"


def test_lines_shared_with_the_nearest_page_go(as_table):
    def page(*own):
        return "<body><div>Welcome to the site</div>" + "".join(f"<p>{line}</p>" for line in own) + "<div>All rights reserved</div>"

    rows = [
        (1, "http://a.example/news/1", page("First story")),
        (2, "http://a.example/news/2?x=1", page("Second story", "Its end")),
        (3, "http://a.example/news/3", page("Third story")),
        (4, "http://b.example/", page("Alone")),
        (5, "http://a.example/zoo", "<article>Welcome to the site</article>" + page()),
        (6, None, None),
        (7, "", ""),
        (None, "http://a.example/news/4", page("Without an id")),
    ]
    assert texts(as_table, [*rows, rows[0]]) == {
        1: "First story",
        2: "Second story\nIts end",
        3: "Third story",
        4: "Welcome to the site\nAlone\nAll rights reserved",
        5: "Welcome to the site",
        6: "",
        7: "",
        None: "Without an id",
    }


def test_copies_of_a_page_do_not_empty_it(as_table):
    def page(line, views):
        return f"<body><div>Welcome to the site</div><p>{line}</p><p>Read {views} times</p><div>All rights reserved</div>"

    rows = [
        (1, "http://a.example/news/1", page("First story", 5)),
        (2, "http://a.example/news/1", page("First story", 5)),
        (3, "http://a.example/news/1?print=1", page("First story", 12)),
        (4, "http://a.example/news/2", page("Second story", 7)),
        (5, "http://a.example/news/2?print=1", page("Second story", 7)),
    ]
    found = texts(as_table, rows)
    assert found == {i: f"First story\nRead {n} times" for i, n in ((1, 5), (2, 5), (3, 12))} | {i: "Second story\nRead 7 times" for i in (4, 5)}


def test_articles_in_a_wrapper_are_text():
    for wrapper in ("form", "div class='content-sidebar-wrap'"):
        html = f"<body><{wrapper}><p>No</p><article><p>Yes</p><div class='comments'><article>No</article></div></article><nav><article>No</article></nav>"
        assert own_text(html, []) == "Yes"
        assert own_text(html.replace("<article><p>", "<main><p>").replace("</article><nav>", "</main><nav>"), []) == "Yes"
    assert own_text("<template><article>No</article></template><div id=comments><article class=comment>No</article></div>", []) == ""


def test_missing_end_tags():
    assert own_text("<article><p class='notice'>No<p>Yes<ul><li class=ad>No<li>Two<ul><li>Three</ul></ul></article>", []) == "Yes\nTwo\nThree"
    assert own_text("<head><title>No</title><body><main><table><tr><td class=share>No<td>Yes<tr><td>Too</table></main>", []) == "Yes\nToo"
    assert own_text("<article><dl><dt>Word<dd class=promo>No<dd>Meaning</dl><p class=ad>No<table><td><p>No</table></p>Yes</article>", []) == "Word\nMeaning\nNo\nYes"


def test_ids_of_headings_are_no_furniture_and_hidden_elements_no_text():
    html = """<article><h2 id="comments">On comments</h2><section id="social">Social life</section><section id="comments">No</section>
    <p style="color:red; display: none">No</p><div hidden><p>No</p></div><p title="a hidden gem">Yes</p></article>"""
    assert own_text(html, []) == "On comments\nSocial life\nYes"


def test_no_pages(as_table):
    assert texts(as_table, []) == {}


def test_broken_markup_never_fails():
    rng = random.Random(1)
    parts = ["<", ">", "<p", "</", "'", '"', "article", "<article>", "</article>", " class=ad", "<!--", "-->", "<script>", "text", "&amp", "&#x;", "<br/>", "\n"]
    for _ in range(500):
        page_lines("".join(rng.choices(parts, k=30)))


def test_broken_markup_takes_no_longer_than_other_markup():
    start = time.process_time()
    for part in ("<a '", "<", "</b>", "<div><i></p>", "<p><button><i><hr>", "<!-", "<p title=\"", "<script"):
        page_lines(part * 30_000)
    page_lines("<i>" * 30_000 + "</b>" * 30_000)
    assert time.process_time() - start < 30
    assert page_lines("<p title='>Some text</p><p>More</p>")[0] == ["Some text", "More"]


def test_long_pages_that_share_all_lines():
    lines = list(range(20_000))
    tracemalloc.start()
    assert shared_lines(lines, lines) == set(lines)
    assert tracemalloc.get_traced_memory()[1] < 30e6
    tracemalloc.stop()


def test_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == table[-1][-1] and all(x in rest for x in shared)


def test_pages_move_packed_and_unchanged():
    pages = pa.array([None, "", "<article><p>Zürich &amp; 東京 😀</article>", "<article>" + "<p>One more line of text" * 200 + "</article>"])
    packed = _packed(pages)
    assert _texts(packed, pa.array([None] * 4, pa.list_(pa.int64()))).to_pylist() == [own_text(page, []) for page in pages.to_pylist()]
    assert len(packed[3].as_py()) < len(pages[3].as_py()) / 10
