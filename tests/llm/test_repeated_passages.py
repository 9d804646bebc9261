"""Repeated passages that begin and end anywhere, against a search of all windows; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from kohort.llm import line_dedup

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def texts(make: random.Random) -> tuple[list[str], list[str]]:
    """Texts of their own words, half of them with one of ten shared passages of 50 to 90 words inside a line."""
    words = [f"{a}{b}é" if a == "q" else f"{a}{b}" for a in "abcdefghijklmnopq" for b in range(60)]
    some = lambda n: "".join(make.choice(words) + make.choice([" ", " ", " ", ", ", ". ", "\n"]) for _ in range(n))
    passages = [some(make.randint(50, 90)).strip() for _ in range(10)]
    return [some(make.randint(1, 60)) + (f"{passages[i % 10]} " if i % 2 else "") + some(make.randint(1, 60)) for i in range(120)], passages


def test_only_repeats_go_and_most_of_each(spark):
    rows, passages = texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, spans string, start int").repartition(7)
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    seen, removed, planted = set(), 0, 0
    for i, text in enumerate(rows):
        data = text.encode()
        words = [(len(text[: m.start()].encode()), m[0]) for m in WORD.finditer(text)]
        windows = [tuple(w for _, w in words[at : at + 20]) for at in range(len(words) - 19)]
        repeated = {at + k for at, window in enumerate(windows) if window in seen for k in range(20)}
        cut = {n for n, (at, _) in enumerate(words) if any(s["start"] <= at < s["end"] for s in got[i]["spans"])}
        assert cut <= repeated
        removed, planted = removed + len(cut), planted + len(repeated)
        seen.update(windows)
        kept, at = b"", 0
        for span in got[i]["spans"]:
            assert at <= span["start"] < span["end"] <= len(data)
            kept, at = kept + data[at : span["start"]], span["end"]
        assert got[i]["text"].encode().rstrip(b"\n") == (kept + data[at:]).rstrip(b"\n")
    assert removed > 0.8 * planted > 1000
    assert all(sum(p in r["text"] for r in got.values()) <= 1 for p in passages)


def test_one_passage_in_most_documents(spark):
    """Equal runs that fill whole partitions: only the first document keeps them."""
    shared = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(3000).selectExpr("id as doc_id", f"if(id = 7, null, concat('{shared}', '\n', id)) as text").repartition(8)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.filter("text like 'w0%'").count() == 1 and got.filter("text = cast(doc_id as string)").count() == 2998
