"""Pages whose wrappers are named like furniture; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from kohort.llm import html_text

PROSE = "The river rose for three days and the old bridge was closed to all carts until the water fell again in the valley."
ARTICLE = f"<article><h1>Flood</h1><p>{PROSE}</p></article>"
NAV = "<nav><a href=x>Home</a></nav>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html class='no-banner'><body class='has-sidebar'>{NAV}{ARTICLE}<div class='sidebar'>Buy now</div></body></html>",
        f"<body id=menu>{NAV}{ARTICLE}</body>",
        f"<body><form id=page>{NAV}{ARTICLE}<div class='site-footer'>Contact</div></form></body>",
        f"<body><div class='wide with-sidebar'><div class='sidebar-left'>{NAV}{ARTICLE}</div></div></body>",
        f"<body>{ARTICLE}<div class='related'><article><p>Other story</p></article></div></body>",
    ],
)
def test_wrappers_do_not_hide_the_article(page):
    assert html_text.main_text(page, html_text.trained_tree()) == f"Flood\n{PROSE}"


def test_form_around_a_page_without_article_is_no_furniture():
    blocks = html_text.page_blocks(f"<body class='has-sidebar'><form>{NAV}<h1>Flood</h1><p>{PROSE}</p></form><form>Search</form>")
    assert [b[3] for b in blocks] == [True, False, False, True]
