"""Corpus operators against brute-force versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kohort.llm import decontamination, html_text, language, line_dedup, near_duplicates, packing, quality, suffix_dedup, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, hash string, row long"
RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choice("abcdefghijklmnoprstuwé") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


PASSAGE, LINE = sentence(60), sentence(30)
BASE = sentence(200)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, periodic, empty, null and very long texts; extra columns with common names."""
    near = BASE.split()
    near[50] = "changed"
    texts = [BASE, BASE, " ".join(near), f"{sentence(20)} {PASSAGE}", f"{PASSAGE} {sentence(30)}", f"{sentence(9)}\n{LINE}\n{sentence(9)}", f"{LINE.replace(' ', ', ')}\n{LINE}", "", None, " \n ", "ab" * 300, "word", sentence(30_000)]
    texts += [sentence(RANDOM.randint(1, 120)) for _ in range(20)]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_strings_equal_a_scan_of_all_windows(docs, rows, none):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        cut = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            cut |= set(range(at, at + 100)) if window in seen else set()
            seen.add(window)
        want[i] = bytes(b for n, b in enumerate(data) if n not in cut)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.drop_repeated_strings(docs).collect()}
    assert got == want
    assert suffix_dedup.drop_repeated_strings(none).count() == 0


def test_benchmark_hits_equal_a_lookup_of_all_windows(spark, docs, rows, none):
    items = [(1, PASSAGE), (2, " ".join(PASSAGE.split()[5:16])), (3, "word"), (4, None), (5, ""), (6, sentence(40))]
    windows = {}
    for i, text in items:
        w = words(text)
        for at in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[at : at + min(10, len(w))]), set()).add(str(i))
    want = {}
    for i, text, *_ in rows:
        w, hit, owners = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if found := windows.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    owners |= found
        want[i] = (len(w), len(hit), sorted(owners))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, bench)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got.collect()} == want
    assert decontamination.benchmark_hits(none, bench).count() == 0


def test_near_duplicates_are_classes(docs, rows, none):
    got = {r["doc_id"]: (r["class_id"], r["first"]) for r in near_duplicates.similar_classes(docs).collect()}
    assert got[0] == (0, True) and got[1] == (0, False) and got[2] == (0, False)
    assert all(got[i] == (i, True) for i in range(3, len(rows)))
    assert near_duplicates.similar_classes(none).count() == 0


def test_large_group_of_near_copies_has_the_classes_of_all_pairs(spark):
    """Copies with a few or many changed words: some are similar to single members of the group only."""
    pick, texts = random.Random(11), []
    for i in range(150):
        copy = BASE.split()
        for at in pick.sample(range(200), pick.choice([1, 2, 4, 5, 6])):
            copy[at] = f"new{pick.randint(0, 10**6)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.similar_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want and 1 < len(set(want)) < len(texts)


@pytest.mark.parametrize("cell", [near_duplicates.CELL_SETS, 16])
def test_links_of_a_large_group_are_all_counted(spark, monkeypatch, cell):
    """Every text counts all its similar partners, whether its group fills one cell or many."""
    monkeypatch.setattr(near_duplicates, "CELL_SETS", cell)
    pick, texts = random.Random(5), []
    for i in range(60):
        copy = BASE.split()
        for at in pick.sample(range(200), pick.choice([1, 2, 3, 4])):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame([*enumerate(texts), (60, texts[0]), (61, "alone")], "doc_id long, text string")
    got = {r["doc_id"]: r["n_links"] for r in near_duplicates.similar_classes(docs).collect()}
    assert [got[i] for i in range(62)] == [*want, want[0], 0] and 12 < max(want) and min(want) < 59


def test_repeated_lines_go_and_offsets_fit(docs, rows, none):
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[5]["text"] == rows[5][1] and got[6]["text"] == "" and got[8]["text"] is None
    assert got[6]["spans"][0]["start"] == 0 and got[6]["hash"] == "x"
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_text_statistics_and_verdicts(docs, rows, none):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for i, text, *_ in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", text or "") if x]
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(w), sum(map(len, w)))
        assert got[i]["base_failed"] == (len(w) < 20) and got[i]["kept"] == (len(w) >= 20)
    assert quality.quality_verdicts(none).count() == 0


def test_packed_pieces_cover_every_document_once(docs, rows, none):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = packing.pack_documents(docs, ranks).toPandas()
    for _, piece in got.groupby("doc_id"):
        piece = piece.sort_values("start")
        assert list(piece["start"]) == [0, *piece["length"].cumsum()[:-1]] and piece["length"].sum() == piece["doc_tokens"].iloc[0]
    for _, one in got.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert list(one["offset"]) == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 1024
    assert got["doc_id"].nunique() == len(rows)
    assert packing.pack_documents(none, ranks).count() == 0


def test_archives_return_every_payload(spark, tmp_path):
    page = "<p>é" + "x" * 1500
    pages = [(1, "http://a b", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "ü\r\n\r\nWARC/1.1\r\n" * 20_000), (7, "u", page)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(table), str(tmp_path / "w"), segment=5000)
    got = {int(r["page_id"]): r for r in warc.read_captures(spark, str(tmp_path / "w")).collect()}
    for i, _, text in pages:
        data = (text or "").encode()
        assert got[i]["complete"] and got[i]["payload_digest"] == hashlib.sha1(data).hexdigest() and got[i]["payload_bytes"] == len(data)
        assert got[i]["refers_to"] == ("7" if i in (1, 2) else None) and (i in (1, 2) or bytes(got[i]["payload"]) == data)


def test_missing_segment_is_reported(spark):
    rows = [("<urn:page:1:0:1>", "<urn:page:1:0:1>", "response", None, None, 1, 0, b"a"), ("<urn:page:1:0:3>", "<urn:page:1:0:1>", "continuation", None, None, 3, 3, b"c")]
    assert not warc.reassembled(spark.createDataFrame(rows, warc.RECORD)).first()["complete"]


def test_article_text_without_furniture():
    page = "<nav><a href=x>Home</a></nav><div class='ad'>Buy now</div><article><h1>Title</h1><p>One &amp;\n two<p>Three</article><div id=comments><p>Reader</div><script>x</script>"
    tree = html_text.trained_tree()
    assert html_text.main_text(page, tree) == "Title\nOne & two\nThree"
    assert html_text.main_text(None, tree) == html_text.main_text("<!-- open", tree) == ""


def test_languages_are_told_apart(spark):
    common = {"en": "the and of with this that have from they", "de": "der und nicht mit das ist werden auch sich", "fr": "les des une dans pour qui sur pas avec", "es": "los las una para con por que del como"}
    text = lambda v: " ".join(RANDOM.choice(common[v].split()) for _ in range(30))
    training = spark.createDataFrame([(text(v), v) for v in common for _ in range(30)], "text string, lang string")
    docs = spark.createDataFrame([(i, text(v)) for i, v in enumerate(common)] + [(8, None), (9, "12 !")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, training).collect()}
    assert got == dict(enumerate(common)) | {8: "und", 9: "und"}
    assert language.identify_language(docs, training.limit(0)).filter("lang_pred != 'und'").count() == 0


def test_insults_are_found_with_inserted_characters(spark):
    insults = ["zorgface", "plumbwit", "grubhead"]
    bad = [(f"{sentence(20)} {' '.join(RANDOM.sample(insults, RANDOM.randint(1, 2)))} {sentence(9)}", 1) for _ in range(40)]
    training = spark.createDataFrame(bad + [(sentence(30), 0) for _ in range(160)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "you zorgface"), (2, "you z.o.r.g.f.a.c.e"), (3, "you zorgxface"), (4, sentence(30)), (5, ""), (6, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, training).collect()}
    assert min(score[1], score[2], score[3]) > 0.3 > max(score[4], score[5], score[6])
    assert toxicity.score_toxicity(docs, training.filter("toxic = 0")).agg(F.max("score")).first()[0] < 0.01
    assert np.isfinite(list(score.values())).all()


def test_labelled_texts_take_known_labels_and_no_more_than_asked(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(33)] + [(1, 1), (3, None), (None, 1), (99, 0)], "doc_id long, toxic int")
    everything = toxicity.labelled_texts(docs, labels)
    assert everything.columns == ["toxic", "text"] and everything.count() == docs.count()
    assert 0 < toxicity.labelled_texts(docs, labels, most_docs=8).count() < docs.count()
    assert toxicity.labelled_texts(docs, labels.limit(0)).count() == 0
