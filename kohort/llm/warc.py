"""Write pages as WARC archives and read archives back, with segmented records reassembled.

A payload that repeats is stored once, in the response record; other captures
are revisit records that point to it.  Bodies use chunked transfer framing.  A
block longer than a segment is a first record and continuation records, which
name their origin and their segment number; the last one has the total length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.llm.tables import spread_join

SHARED_BYTES = 1000
SEGMENT_CHARS = 1 << 16
CHUNK_CHARS = 1 << 13
RECORDS_PER_FILE = 500
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = SHARED_BYTES) -> DataFrame:
    """Add the payload's size and SHA-1, and for all but the largest id of equal payloads the one they repeat.

    Payloads under ``least`` bytes stand for themselves.  A null page is an
    empty payload.  ``pages`` must read the same rows in the same order each
    time, as a stored table does: row numbers tell captures with equal ids apart.
    """
    sized = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html"), "row": F.monotonically_increasing_id()}
    )
    repeats = (
        sized.filter(F.col("payload_bytes") >= least)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "row")).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return spread_join(sized, repeats, ["payload_digest"], "left").withColumn(
        "original", F.when(F.col("original.row") != F.col("row"), F.col("original"))
    )


def header(fields: dict[str, object]) -> str:
    return "WARC/1.1" + BREAK + "".join(f"{name}: {value}{BREAK}" for name, value in fields.items() if value is not None) + BREAK


def chunked(text: str) -> str:
    """Chunked transfer framing; sizes count UTF-8 bytes."""
    parts = [text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}{BREAK}{p}{BREAK}" for p in parts) + f"0{BREAK}{BREAK}"


def page_records(name: str, url: str | None, html: str, size: int, digest: str, original: str | None, segment: int) -> Iterator[str]:
    """The records of one capture, each without its closing blank lines."""
    http = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}:1>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        block = f"{http}Content-Length: {size}{BREAK}{BREAK}"
        fields |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{original}:1>"}
        yield header(fields | {"Content-Length": len(block.encode())}) + block
        return
    block = f"{http}Transfer-Encoding: chunked{BREAK}{BREAK}{chunked(html)}"
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    for n, part in enumerate(parts, 1):
        if n > 1:
            fields = {k: fields[k] for k in ("WARC-Date", "WARC-Target-URI")}
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{n}>", "WARC-Segment-Origin-ID": f"<{name}:1>"}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = n
        if 1 < n == len(parts):
            fields["WARC-Segment-Total-Length"] = len(block.encode())
        yield header(fields | {"Content-Length": len(part.encode())}) + part


def write_archives(marked: DataFrame, path: str, segment: int = SEGMENT_CHARS) -> None:
    """Write the captures of :func:`mark_revisits` as gzipped WARC files of bounded size."""

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500].astype(object)
                rows = part.where(part.notna(), None).itertuples(index=False)
                yield pd.DataFrame({"value": [r for row in rows for r in page_records(*row, segment)]})

    name = lambda page, row: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row.cast("string"))
    columns = ["url", "html", "payload_bytes", "payload_digest", name(F.col("original.page_id"), F.col("original.row")).alias("original")]
    (
        marked.select(name(F.col("page_id"), F.col("row")).alias("name"), *columns)
        .mapInPandas(records, "value string")
        .write.option("lineSep", BREAK * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parsed_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(BREAK)[1:])
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def dechunked(body: bytes) -> bytes:
    """Payload of a body in chunked transfer framing; fails where the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(out[-1]) < size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk ends early")
        at += 2


RECORD = "record_id string, origin_id string, type string, refers_to string, digest string, segment int, total long, block binary"


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """One row per WARC record of the archives under ``path``: segments of records, or the whole ones."""

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for f, block in parsed_records(gzip.decompress(content)):
                    if ("WARC-Segment-Number" in f) != segmented:
                        continue
                    key = f["WARC-Record-ID"]
                    rows.append((key, f.get("WARC-Segment-Origin-ID", key), f["WARC-Type"], f.get("WARC-Refers-To"), f.get("WARC-Payload-Digest"), int(f.get("WARC-Segment-Number", 1)), int(f.get("WARC-Segment-Total-Length", 0)), block))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInPandas(records, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Join the segments of each record in order; ``complete`` tells if all are there and the length is right."""
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    return (
        records.groupBy("origin_id")
        .agg(parts.alias("parts"), F.max("total").alias("total"), F.max("segment").alias("last"), *map(first, ("type", "refers_to", "digest")))
        .withColumn("block", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.block))"))
        .withColumn(
            "complete",
            (F.size("parts") == F.col("last")) & ((F.col("last") == 1) | (F.octet_length("block") == F.col("total"))) & F.col("type").isNotNull(),
        )
        .drop("parts", "last", "total")
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captures of the archives: page id, payload, its size and SHA-1, record type and what a revisit refers to.

    A revisit has a null payload, and the size and digest its record states.  A
    record with a missing segment, a wrong length or digest or broken framing
    comes back with ``complete`` false and a null payload.  Whole records are
    decoded where they are read; only segments are brought together.
    """
    page = lambda key: key.removeprefix("<urn:page:").rsplit(":", 2)[0] or None if key else None

    def decode(row) -> tuple:
        digest = base64.b32decode(row.digest[5:]).hex() if row.digest else None
        out = (page(row.origin_id), None, None, digest, row.type, page(row.refers_to), False)
        try:
            head, body = row.block.split(b"\r\n\r\n", 1)
            if row.type == "revisit":
                size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                return (out[0], None, size, digest, row.type, out[5], bool(row.complete))
            payload = dechunked(body) if b"Transfer-Encoding: chunked" in head else body
        except (ValueError, TypeError):
            return out
        if not row.complete or hashlib.sha1(payload).hexdigest() != digest:
            return out
        return (out[0], payload, len(payload), digest, row.type, None, True)

    def captures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"]
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500].astype(object)
                out = pd.DataFrame([decode(r) for r in part.where(part.notna(), None).itertuples(index=False)], columns=names)
                yield out.astype({"payload_bytes": "Int64"})

    schema = "page_id string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string, complete boolean"
    whole = read_records(spark, path, segmented=False).withColumn("complete", F.lit(True))
    joined = reassembled(read_records(spark, path, segmented=True))
    return joined.unionByName(whole.select(*joined.columns)).mapInPandas(captures, schema)
