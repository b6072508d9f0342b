"""WARC archives of web pages: writing, segment reassembly and de-chunking.

Records are written by Spark's text writer, whose line separator is the blank line that
ends a WARC record, so the files land wherever Spark can write. Long blocks are cut into
segments: the first record keeps the type, ``continuation`` records name it as origin.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import load, stored
from tickwright.session import new_run_dir

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"


def _record_id(key: str) -> str:
    return f"<urn:page:{key}>"


def _headers(fields: dict[str, object]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload in HTTP chunks."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undo HTTP chunk framing; raises ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(out)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[at : at + size])
        at += size + 2


def page_records(page_id: int, url: str, payload: bytes, digest: str, refers_to, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response in one or more segments."""
    common = {"WARC-Date": DATE, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _record_id(str(refers_to))}
        yield _headers({"WARC-Type": "revisit", "WARC-Record-ID": _record_id(str(page_id)), **common, **profile, "Content-Length": len(block)}) + block
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    for number, at in enumerate(cuts, 1):
        part = block[at : at + segment_bytes]
        fields = {"WARC-Type": "response" if number == 1 else "continuation", "WARC-Record-ID": _record_id(f"{page_id}" if number == 1 else f"{page_id}:{number}"), **common}
        if len(cuts) > 1:
            fields["WARC-Segment-Number"] = number
            if number > 1:
                fields["WARC-Segment-Origin-ID"] = _record_id(str(page_id))
            if number == len(cuts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _headers({**fields, "Content-Length": len(part)}) + part


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one page table (page_id, url, html) as gzipped WARC files below ``path``.

    A null html is an empty payload, a null url an empty target. Of pages with equal
    payloads the one with the largest page_id is stored, the others revisit it. Page ids
    identify records and must be unique and not null; rows with a null id are left out.
    """

    def digests(batches):
        for pdf in batches:
            payloads = [(h or "").encode() for h in pdf["html"]]
            yield pd.DataFrame({"page_id": pdf["page_id"], "digest": [payload_digest(p) for p in payloads]})

    pages = pages.where("page_id is not null").select("page_id", "url", "html")
    seen = stored(pages.mapInPandas(digests, "page_id long, digest string"), "payload-digests")
    repeated = stored(seen.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    revisits = seen.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "refers_to")

    def records(batches):
        for pdf in batches:
            out = []
            for page_id, url, html, target in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["refers_to"], strict=True):
                payload = (html or "").encode()
                clean = (url or "").replace("\r", "%0D").replace("\n", "%0A")
                out += page_records(page_id, clean, payload, payload_digest(payload), None if pd.isna(target) else int(target), segment_bytes)
            yield pd.DataFrame({"record": out})

    lines = pages.join(revisits, "page_id", "left").mapInPandas(records, "record binary")
    lines.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive, gzipped or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data))) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files and reassemble segmented records.

    Returns record_id, record_type, refers_to, payload_digest, payload_bytes, payload and
    ``problem``, which is null for a sound record and otherwise says what is wrong:
    missing segments, a total length that does not fit, broken chunks or a wrong digest.
    """

    def segments(batches):
        for pdf in batches:
            for data in pdf["content"]:
                rows = []
                for f, block in parse_archive(data):
                    rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 1)), f.get("warc-segment-total-length"), f["warc-type"], f.get("warc-refers-to"), f.get("warc-payload-digest", ""), block))
                yield pd.DataFrame(rows, columns=["record_id", "number", "total", "type", "refers_to", "digest", "block"])

    schema = "record_id string, number int, total string, type string, refers_to string, digest string, block binary"
    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(segments, schema)
    whole = found.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
        F.max("total").cast("long").alias("total"),
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("type", "refers_to", "digest")],
    )

    def decoded(batches):
        for pdf in batches:
            rows = []
            for record_id, parts, total, kind, target, digest in zip(*[pdf[c] for c in ("record_id", "parts", "total", "type", "refers_to", "digest")], strict=True):
                block, problem, payload = b"".join(p["block"] for p in parts), None, b""
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
                    problem = "missing segments"
                elif not pd.isna(total) and total != len(block) or pd.isna(total) and len(parts) > 1:
                    problem = "total length"
                head, _, body = block.partition(b"\r\n\r\n")
                size = next((int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(body))
                digest = digest.removeprefix("sha1:")
                if problem is None and kind != "revisit":
                    try:
                        payload = dechunked(body) if b"chunked" in head.lower() else body
                        size = len(payload)
                        problem = None if payload_digest(payload) == digest else "digest"
                    except ValueError:
                        problem = "chunks"
                rows.append((record_id, kind, target, digest, size, payload, problem))
            yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"])

    return whole.mapInPandas(decoded, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list what each record holds."""
    path = new_run_dir(spark, "warc")
    write_archives(load(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "([0-9-]+)>$", 1).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem"
    )
