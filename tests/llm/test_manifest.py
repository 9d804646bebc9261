"""The dataset manifest against a plain recursive version on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kohort.llm import manifest

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, arrived string, leaf int, tree string, at double, block string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """Root, and for every node the runs and places on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i // 8 * 8 : i // 8 * 8 + 8], i % 8))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {lang: sorted((r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(*r[:2], r[3]), r) for r in rows if r[1] == lang) for lang in langs}
    trees = {lang: tree([g[2] for g in group]) for lang, group in groups.items()}
    root, above = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, upper in zip(langs, above):
        for (_, _, digest, _, row), path in zip(groups[lang], trees[lang][1]):
            node, proof = leaf(row[0], row[1], row[3]), ""
            for run, place in path + upper:
                proof += "".join(run[:place] + run[place + 1 :])
                node = sha("".join(run[:place] + [node] + run[place + 1 :]))
            out.append((row[0], digest, trees[lang][0], root, sha(proof), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("size, langs, depth", [(700, ["en", "de", None, "é"], 2), (70, [f"l{i}" for i in range(20)], 1), (1, ["en"], 4), (9000, ["en", "fr"], 4)])
def test_proofs_equal_a_recursive_version(spark, monkeypatch, size, langs, depth):
    """Superblocks of 64, 8 and 4,096 leaves; null and repeated ids, empty and null texts, clashing columns."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", depth)
    monkeypatch.setattr(manifest, "BLOCK", 8**depth)
    text = lambda i: None if i % 11 == 0 else "" if i % 13 == 0 else f"Text {i % 50} É"
    rows = [(None if i % 97 == 96 else i // 2 * 2, langs[i * i % 7 % len(langs)], text(i), text(i) if i % 3 else (text(i) or "").upper() or text(i), 1, "x", 0.5, "b") for i in range(size)]
    got = manifest.row_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, ["doc_id", "lang", "arrived"])
    got = sorted((tuple(r) for r in got.collect()), key=str)
    assert [r[:6] for r in got] == [r[:6] for r in expected(rows)]
    assert [r[6] for r in got] == [r[6] for r in expected(rows)]


def test_empty_table_and_untouched_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.row_proofs(none, FIELDS).count() == 0
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("same").alias("text"))
    assert manifest.row_proofs(rows, FIELDS).filter("verified").count() == 300
