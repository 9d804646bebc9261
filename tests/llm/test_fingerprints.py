"""Fingerprint groups against a comparison of all pairs; texts and fingerprints are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from kohort.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint int, root string, cell double"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id that each id reaches, by comparing all pairs."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, x in values.items():
            low = min(group[j] for j, y in values.items() if (x ^ y).bit_count() <= distance)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    return group


@pytest.mark.parametrize("limit, distance", [(10**6, 4), (3000, 4), (100, 2)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, limit, distance):
    """Chains and dense clouds of near values, copies and zero; small limits divide cells again and again."""
    make = random.Random(1)
    values = [make.getrandbits(64) for _ in range(60)] + [0, 0, 1 << 63]
    flip = lambda x, n: x ^ sum(1 << p for p in make.sample(range(64), n))
    for center in values[:4]:
        values += [flip(center, make.randint(0, 7)) for _ in range(40)]
    for _ in range(12):
        values.append(flip(values[-1], distance))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    monkeypatch.setattr(fingerprints, "fingerprints", lambda docs, *_: docs.selectExpr("doc_id as id", "value as fingerprint"))
    docs = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "doc_id long, value long").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in fingerprints.fingerprint_groups(docs, distance=distance, limit=limit).collect()}
    assert got == plain_groups(dict(enumerate(values)), distance)


def test_texts(spark):
    """Null, empty, short and long texts, other white space, letters beyond ASCII, repeated rows and clashing columns."""
    make = random.Random(2)
    long = " ".join(make.choice(["la", "Casa", "DE", "é", "É", "x1"]) for _ in range(20_000))
    texts = [None, "", " \n\t", "Word", "word", "two words", "one two three four", "a\x0bb\x0cc\xa0d e\r\nf g", long, long.lower().replace("É".lower(), "é"), long[:-3]]
    rows = [(i, t, 1, "r", 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4] + [(None, "word", 1, "r", 0.5)], SCHEMA)
    got = fingerprints.fingerprint_groups(docs).collect()
    values = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert len(got) == len(rows) + 2
    assert all(r["fingerprint"] % (1 << 64) == values[3 if r["doc_id"] is None else r["doc_id"]] for r in got)
    groups = plain_groups(values, 4)
    assert all(r["component_id"] == groups[3 if r["doc_id"] is None else r["doc_id"]] for r in got)
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
