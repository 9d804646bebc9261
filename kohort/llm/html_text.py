"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at block-level tags.  Each block is described by its
words and link density, those of the blocks before and after it, and whether it
stands in an element that holds page furniture or in the article.  The tree is
trained on the labelled blocks in ``html_blocks.csv``.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.textarrays import slices

BLOCKS_FILE = Path(__file__).with_name("html_blocks.csv")
#: Comments, elements whose content is not text, declarations, and tags, whose quoted attributes may hold a closing bracket.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]{0,9999}\"|'[^']{0,9999}')*+(?=>)|[^>]*)>", re.S | re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
HOLDERS = set("article aside blockquote body details dialog div fieldset figure footer form head header main menu nav ol section table title ul".split())
FURNITURE = set("aside dialog footer form head header menu nav select button title".split())
#: A furniture word in a name, unless the name tells what an element has or lacks, such as has-sidebar.
FURNITURE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![\w-])(?!(?:\w+-+)*(?:has|have|no|with|without)-)(?:\w+-+)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)\b",
    re.I,
)


def page_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, words in links, and whether each block is in page furniture and in the article.

    The page itself is no furniture, nor is what wraps its main part or first
    article, whatever its name, a form around the page's heading, or the header of
    an article, which holds its headline.
    """
    blocks, parts, linked, stack, link, at, articles = [], [], 0, [], False, 0, 0

    def close() -> None:
        nonlocal parts, linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((text, text.count(" ") + 1, linked, [*stack], any(name in ("article", "main") for name, _ in stack)))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.split()) if link else 0

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            link = (not token[2]) if name == "a" else link
            if name == "br":
                parts.append(" ")
            continue
        close()
        link = False
        if token[2]:
            spots = [i for i, (open_name, _) in enumerate(stack) if open_name == name]
            del stack[spots[-1] if spots else len(stack) :]
            continue
        if stack and stack[-1][0] == name == "p":
            stack.pop()
        articles += name == "article"
        if name == "main" or name == "article" and articles == 1:
            wrappers = [element for element in stack if element[0] == "form" or element[0] not in FURNITURE]
        else:
            wrappers = [element for element in stack if element[0] == "form"] if name == "h1" else []
        for element in wrappers:
            element[1] = False
        within = any(open_name in ("article", "main") for open_name, _ in stack)
        names = re.sub("header", "", token[4], flags=re.I) if within else token[4]
        furniture = name in FURNITURE and not (within and name == "header")
        furniture |= name not in ("html", "body", "main") and bool(FURNITURE_NAME.search(names))
        if name in HOLDERS or furniture:
            stack.append([name, furniture])
    add(page[at:])
    close()
    return [(text, words, linked, any(f for _, f in around), inside) for text, words, linked, around, inside in blocks]


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """Words and link density of each block and its neighbours, then the two places."""
    own = np.array([[words, linked / words] for _, words, linked, _, _ in blocks]).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([b[3:] for b in blocks], float).reshape(-1, 2)])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A binary tree of (column, limit, low branch, high branch) with shares of ``y`` as leaves, by Gini impurity."""
    share = float(y.mean())
    if not depth or share in (0.0, 1.0):
        return share
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            cost = sum(m.sum() * y[m].mean() * (1 - y[m].mean()) for m in (low, ~low))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, column, limit, low)
    if best is None:
        return share
    _, column, limit, low = best
    return column, float(limit), fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def tree_values(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    column, limit, low, high = tree
    return np.where(x[:, column] <= limit, tree_values(low, x), tree_values(high, x))


def trained_tree(path: Path = BLOCKS_FILE):
    with open(path, newline="") as lines:
        table = np.array([[float(v) for v in row] for row in list(csv.reader(lines))[1:]])
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree) -> str:
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b[0] for b, value in zip(blocks, tree_values(tree, block_features(blocks))) if value >= 0.5)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, its blocks joined by line breaks; empty for null, empty and textless pages.

    Returns page_id, url and text, one row per input row.  Markup that is never
    closed ends with the page.
    """
    tree = trained_tree()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return chosen.mapInArrow(extracted, f"page_id {pages.schema[id_col].dataType.simpleString()}, url string, text string")
