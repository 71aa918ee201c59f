"""Main text of pages whose layouts differ from those learned from."""

import time

import pytest

from basketry.llm.page_text import extract_text, read_page

# Made-up pages and what a reader would call their text.
PAGES = [
    (
        '<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        "<article><h1>Fish &amp; chips</h1><p>One  <b>two</b>\n three.<p>Four<br>five.</article><div class='comments'><p>Nice!</p></div><footer>&copy; me</footer>",
        "Fish & chips\nOne two three.\nFour five.",
    ),
    ('<body><div class="top-menu"><a href="/">A</a></div><div id="main-content"><p>Body text stands here.</p></div><div id="footer"><p>Terms</p></div></body>', "Body text stands here."),
    ("<html><body><h1>Fog</h1><p>Fog is a cloud on the ground.</p><p>It lifts at noon.</p></body></html>", "Fog\nFog is a cloud on the ground.\nIt lifts at noon."),
    ('<html><body class="post"><nav><a href="/">Home</a></nav>Only one line.<footer>Imprint</footer></body></html>', "Only one line."),
    ("<p>No body tag.</p></body><p>Late words.</p>", "No body tag.\nLate words."),
    ("<html><head><title>T</title><meta charset=utf-8><body><article><p>An open head.</p></article></body></html>", "An open head."),
    ("<html><head><title>T</title><p>Neither head nor body end.</p>", "Neither head nor body end."), ("<head><title>T</title>Bare words.", "Bare words."),
    ("<body><button>Menu<article><h1>T</h1><p>The button was never closed.</p></article></body>", "T\nThe button was never closed."),
    (
        '<body><article><h1>T</h1><p>Some text here.</p><p>More of it.</p><div class="related-posts"><h4>Related posts</h4><p>Old thing</p></div>'
        '<footer class="entry-footer"><p>Posted by me</p></footer></article><div>Copyright 2020 Someone</div></body>',
        "T\nSome text here.\nMore of it.",
    ),
    ("<article><p>Whole.</p></article><a href='x", "Whole."), ("", ""), (None, ""), ("<<<>>> &&&", None), ("<div>" * 3000 + "deep", None),
]


def test_pages(spark):
    rows = [(i, "u", html) for i, (html, _) in enumerate(PAGES)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(PAGES)
    for i, (_, text) in enumerate(PAGES):
        assert found[i].n_chars == len(found[i].text)
        assert text is None or found[i].text == text


def test_an_empty_table_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "u", "<p>Same page.</p>", "x", 5)] * 3
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "u", "Same page.", 10)] * 3
    assert extract_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("piece", ["<a ", "<a b='\"", "<!--", "<div></p>", "<b><i></i>", "</a ", "<![CDATA["])
def test_malformed_pages_take_linear_time(piece):
    start = time.process_time()
    read_page("<p>Text</p>" + piece * 40_000)
    assert time.process_time() - start < 5
