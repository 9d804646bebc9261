"""Archives that hold whole and segmented records; all pages are made up for the tests."""

from __future__ import annotations

import hashlib

from kohort.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, complete int"


def test_whole_and_segmented_records(spark, tmp_path):
    """Short pages are whole records, long ones have segments; null ids, urls and pages, copies and repeated rows."""
    long = "".join(f"<p>é{i}</p>\r\n\r\n" for i in range(2000))
    pages = [(1, "http://a/b c", "<p>short</p>", "x", 1), (2, None, long, "x", 1), (3, "u", long, "x", 1), (4, "u", None, "x", 1), (4, "u", None, "x", 1), (None, "u", "", "x", 1), (5, "u", long + "!", "x", 1)]
    path = str(tmp_path / "archives")
    warc.write_archives(warc.mark_revisits(spark.createDataFrame(pages, SCHEMA).repartition(2)), path, segment=4000)
    assert warc.read_records(spark, path, segmented=True).count() > 10 and warc.read_records(spark, path, segmented=False).count() == 5
    got = sorted((r["page_id"] or "", r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"], r["complete"]) for r in warc.read_captures(spark, path).collect())
    want = []
    for page, _, html, *_ in pages:
        data = (html or "").encode()
        revisit = page == 2
        want.append((str(page or ""), hashlib.sha1(data).hexdigest(), len(data), "revisit" if revisit else "response", "3" if revisit else None, True))
    assert got == sorted(want)


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(warc.mark_revisits(spark.createDataFrame([], SCHEMA)), path)
    assert warc.read_captures(spark, path).count() == 0
