"""Repeated passages of short lines; all texts are made up for the tests."""

from __future__ import annotations

from kohort.llm import line_dedup


def line(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_repeated_passage_of_short_lines_goes(spark):
    passage = "\n".join([line("a", 16), line("b", 19), "", line("c", 19), line("d", 3)])
    texts = [f"{line('x', 5)}\n{passage}\n{line('y', 9)}", f"{passage}\n{line('z', 9)}", f"{line('a', 16)}\n{line('w', 9)}", f"{line('v', 4)}\n{passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [got[i]["text"] for i in range(4)] == [texts[0], line("z", 9), texts[2], line("v", 4)]
    cut = [texts[1].encode()[s["start"] : s["end"]].decode() for s in got[1]["spans"]]
    assert cut == f"{passage}\n".splitlines(keepends=True)


def test_a_short_line_repeated_many_times_stays_once(spark):
    docs = spark.createDataFrame([(1, "\n".join([line("a", 7)] * 9)), (2, "\n".join([line("b", 7)] * 2))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: line("a", 7), 2: f"{line('b', 7)}\n{line('b', 7)}"}
