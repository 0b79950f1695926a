"""Main texts of made-up pages."""

from signalyard.llm import html_content

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy it now</div>
<article><h1>A &amp; B</h1><p><b>First  part
goes on.<br><p>Second &eacute; part.</p><aside>See also</aside><p>End.</p><div class="comments"><p>Great page!</p></div>
</article><form>Sign up <input></form><footer>&copy; someone</footer></body></html>"""
TEXT = "A & B\nFirst part goes on.\nSecond é part.\nEnd."


def test_main_text(spark):
    plain = PAGE.replace("article>", "div>")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b"), (5, "u", plain), (1, "u", PAGE)]
    got = [tuple(r) for r in html_content.extract(spark.createDataFrame(rows, "page_id int, url string, html string"))
           .select("page_id", "text").collect()]
    assert sorted(got) == [(1, TEXT), (1, TEXT), (2, ""), (3, ""), (4, "cut off"), (5, TEXT)]


def test_barred_parts_do_not_cut_the_text():
    first, last = " ".join(f"first{i}" for i in range(60)), " ".join(f"last{i}" for i in range(40))
    advert = f"<div class='ad'><p>{'buy ' * 70}</p><img class='ad'></div>"
    assert html_content.main_text(f"<article><p>{first}</p>{advert}<p>{last}</p></article>", {}) == f"{first}\n{last}"


def test_layout_names_do_not_bar_the_page():
    for frame in ("html", "body", "main", "article"):
        page = f"<{frame} class='has-sidebar'><p>The text.</p><div class='sidebar'>More</div></{frame}>"
        assert html_content.main_text(page, {"word": 2.0}) == "The text."


def test_articles_are_whole(spark, sf0001):
    """In pages whose content is one article element, its text is returned whole."""
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    got = {r.page_id: r.text for r in html_content.extract(pages).collect()}
    for row in pages.collect():
        inside = row.html.partition("<article>")[2].partition("</article>")[0]
        words = [w for token in html_content.read_page(inside) if token.feature == "word" for w in token.text.split()]
        assert got[row.page_id].split() == html_content.html.unescape(" ".join(words)).split()


def test_article_text_is_whole_around_odd_parts():
    """Made-up articles with parts that look like menus, or whose tags no labelled page holds."""
    weights = {"word": 0.5, "p": 0.4, "/p": 0.4, "li": -3.0, "/li": -3.0, "article": 1.0}
    rows = "".join(f"<tr><td>{i}<td>{i * i}" for i in range(40))
    cells = "\n".join(f"{i}\n{i * i}" for i in range(40))
    parts = [("<svg/>", ""), (f"<table>{rows}</table>", cells), ("<table><tr><td>beta</td><td>gamma</td></table>", "beta\ngamma"),
             ("<div class='related-work'><p>Others did <a href='/x'>this</a> before.</p></div>", "Others did this before."),
             ("<section id=search><h2>Search</h2><p>How to find things.</p></section>", "Search\nHow to find things."),
             ("<div class='related'><h3>More</h3><ul><li><a>One more story</a></li></ul></div>", ""),
             ("<ul><li class='share'>Share this<li>An item</ul>", "An item"), ("<p class='ad'>Buy<h2>Next</h2>", "Next"),
             ("one<br>line", "one line"), ("<custom-tag>own</custom-tag>", "own"), ("<svg><text>x</text></svg>", "")]
    for part, text in parts:
        page = f"<body><article><p>The first words of it.</p>{part}<p>And the last.</p></article></body>"
        want = "\n".join(t for t in ("The first words of it.", text, "And the last.") if t)
        assert html_content.main_text(page, weights) == want, part


def test_very_long_page():
    words = "word " * 300_000
    assert html_content.main_text(f"<article><p>{words}</p></article>" + "<div>" * 2000, {"word": 1.0}) == words.strip()


def test_empty(spark):
    assert html_content.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
