"""Main text extraction from small pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from bikeflow.llm import pages
from bikeflow.llm.pages import main_texts, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-menu">
<nav><ul><li>Menu {0}</li></ul></nav><!-- c --><div class="top ad">Buy {0}</div>
<article><h1>Head &amp; {0}</h1><p><b>One<br><p>t<i>w</i>o &lt;x&gt;&nbsp; {0}.</p><div>Join 9,000 readers</div><ul><li>a<li>b{0}</ul></article>
<section class="comments"><article>Nice {0}</article></section><footer>&copy; {0}</footer></body></html>"""


@pytest.mark.parametrize("sent", [0, 1 << 22])
def test_site_templates_go(spark, monkeypatch, sent):
    monkeypatch.setattr(pages, "SENT_TEMPLATES", sent)
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(6)] + [(9, "http://b.example", PAGE.format(9)), (10, None, None), (11, "x", ""), (12, "http://a.example/12", "<p>No article <b>here")]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head & 3 One two <x> 3. a b3"
    assert got[9] == "Head & 9 One two <x> 9. Join 9,000 readers a b9"
    assert (got[10], got[11], got[12]) == ("", "", "No article here")
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_one_article_keep_their_text(spark):
    article = "<article><h1>Bridge opens</h1><div>The new bridge opened today.</div></article>"
    rows = [(i, f"https://a.example/{i}", article if i < 8 else f"<article><p>Text {i}</article>") for i in range(20)]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(8)} == {"Bridge opens The new bridge opened today."} and got[8] == "Text 8"


def test_a_box_of_one_section_goes_on_a_large_host(spark):
    """An article under several headings stays, though it recurs as often as the box."""
    box, story = "<div>Join our readers</div>", "<div>The new bridge opened today and many came to see it.</div>"
    held = lambda i: box if i < 6 else story if i < 12 else ""
    rows = [(i, f"https://a.example/{i}", f"<article><p>Text number {i} of the site{held(i)}</article>") for i in range(200)]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text number 3 of the site" and got[9].endswith("many came to see it.")


def test_broken_and_long_markup():
    assert " ".join(t for t, _ in read_page("</div><p>a</b><p>b</p></p><<x")).startswith("a b")
    assert read_page("<p>" + "word " * 50000)[0][0].count("word") == 50000


def page_text(html):
    return " ".join(text for text, _ in read_page(html))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><body><p>Text", "Text"),
        ("<head><title>T</title><p>Text", "Text"),
        ("<title>T</title>Text", "T Text"),
        ("<body><form action=x><nav>Menu</nav><p>A long text in a form that wraps the page.</p><input></form>", "A long text in a form that wraps the page."),
        ("<p>A long text beside a form for readers.</p><form><p>Your name</p></form>", "A long text beside a form for readers."),
        ("<div class='content no-sidebar'><p>Text of the page</p></div><div class='left-sidebar'>Links</div>", "Text of the page"),
        ("<article class='post share-enabled'>Text</article><div class='comment-list'><article>A very long reply to it</article></div>", "Text"),
        ("<p>Text<footer><p>(c) Company</p></footer>", "Text"),
        ("<p>Text<nav><ul><li>One<li>Two</ul><p>More</p></nav><p>End", "Text End"),
        ("<ul><li>a<div>b<li>c</ul>", "a b c"),
        ("<table><tr><td>a<td>b<table><tr><td>c</table><tr><td>d</table>", "a b c d"),
        ("<b>bold<div>block</b> text</div>", "bold block text"),
    ],
)
def test_omitted_tags_and_names(html, text):
    assert page_text(html) == text


def test_time_grows_with_the_page():
    def seconds(html):
        start = time.perf_counter()
        read_page(html)
        return time.perf_counter() - start

    for part in ("<div>text</div>", "<div><p>text<ul><li>item</ul></div>"):
        assert seconds(part * 20_000) < 40 * max(seconds(part * 2_000), 0.01)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "https://a.example/1", "<p>One</p>", "x", 5)] * 2 + [(2, "https://a.example/2", "<p>Two</p>", None, None)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string, runs int"))
    assert sorted(map(tuple, got.collect())) == [(1, "https://a.example/1", "One")] * 2 + [(2, "https://a.example/2", "Two")]
