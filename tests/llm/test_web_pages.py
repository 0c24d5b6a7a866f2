"""Layout of odd and broken pages.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from ballotspark.llm import web_pages

CASES = {
    "a doubled quote": ('<p class="a"">Hello <b class="x">bold</b> end</p>', "Hello bold end"),
    "a stray quote": ("<p title=it's>one</p><p 'x'>two</p>", "one\n\ntwo"),
    "a quoted end of tag": ('<p title="a > b" data-x = \'>\'>one</p>', "one"),
    "blocks in a cell": ("<table><tr><td><p>one</p><p>two</p><ul><li>a<li>b</ul><td>side</table>", "one  side\n\ntwo\n\n- a\n- b"),
    "spanned columns": ("<table><tr><td colspan=2>wide<td>c<tr><td>1<td>2<td>3</table>", "wide  c\n1  2  3"),
    "spanned rows": ("<table><tr><td rowspan=2>ab<td>c<tr><td>d<tr><td>e<td>f</table>", "ab  c\n    d\ne   f"),
    "odd spans": ("<table><tr><td colspan=0>a<td rowspan=x colspan=99999999999>b<td>c</table>", "a  b  c"),
    "labels of buttons": ("Find <input name=q value=no> <input type=submit value='Search &amp; go'><input type=hidden value=no>", "Find Search & go"),
}


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    page, text = CASES[case]
    assert web_pages.visible_text(page) == text


def test_long_lines_do_not_widen_a_column():
    long = "word " * 100
    page = f"<table><tr><td>{long}<td>x<tr><td>ab<td>y<tr><td>abcd<td>z</table>"
    assert web_pages.visible_text(page).split("\n") == [f"{long.strip()}  x", "ab    y", "abcd  z"]


@pytest.mark.parametrize("tag", ["<div>", "<li>", "<ul><li>", "<table><tr><td>", "<b>", "<td>", "</div><p>"])
def test_time_grows_with_the_page(tag):
    """Four times the unclosed tags may take ten times as long, not sixteen."""
    def seconds(n):
        start = time.process_time()
        assert web_pages.visible_text("<div>" + f"{tag}x" * n).count("x") == n
        return time.process_time() - start
    seconds(100)
    assert seconds(8000) < 10 * max(seconds(2000), 0.02)


def test_odd_rows(spark):
    rows = [(1, None, None, "mine"), (1, "u", "", "mine"), (2, "u", "<p>a", "mine"), (2, "u", "<p>a", "mine"), (None, None, "b", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = web_pages.page_texts(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, None, ""), (1, "u", ""), (2, "u", "a"), (2, "u", "a"), (None, None, "b")], key=str)
    assert web_pages.page_texts(pages.limit(0)).count() == 0
