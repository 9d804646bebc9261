"""Headlines and short paragraphs with and without an article element; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from kohort.llm import html_text

PROSE = "The river rose for three days and the old bridge was closed to all carts until the water fell again in the valley."
MENU = "<div><a href=a>Home</a></div><div><a href=b>News</a></div><div><a href=c>All our stories</a></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Daily News</header><article><header class='entry-header'><h1>Flood</h1><nav><a href=x>Up</a></nav></header><p>{PROSE}</p><p>Sad.</p></article>",
        f"<article><div class='post-header'><h1>Flood</h1></div><p title='a > b' data-x=\"<i>\">{PROSE}</p><p>Sad.</p></article>",
        f"<body><nav><a href=x>Home</a></nav><h1>Flood</h1><p>{PROSE}</p><p>Sad.</p><footer>Contact</footer></body>",
        f"<body>{MENU}<h1>Flood</h1><p>{PROSE}</p><p>Sad.</p></body>",
    ],
)
def test_whole_text_without_markup(page):
    """In the last page nothing but link density tells the menu from the text."""
    assert html_text.main_text(page, html_text.trained_tree()) == f"Flood\n{PROSE}\nSad."


def test_unclosed_quotes_end_with_their_tag():
    page = f"<article><p title=\"open>{PROSE}</p><p class=don't>Sad.</p></article>" + "<p title='x" * 2000
    assert html_text.main_text(page, html_text.trained_tree()).startswith(f"{PROSE}\nSad.")


def test_empty_tables_and_repeated_rows(spark):
    schema = "page_id long, url string, html string, text int"
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "u", f"<p>{PROSE}</p>", 1)] * 2 + [(None, None, None, None)]
    assert sorted((r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, schema)).collect())) == ["", PROSE, PROSE]
