"""Deduplicated web archives (WARC) of page tables.

Only headers are compared: payload digest, size and page id are shuffled by digest,
the largest page id of each digest becomes the original response, and the others
are joined to it as revisits. Page bodies move once, with their decision, into the
archives. A revisit record has fresh headers and no body.

Every record is a gzip member of its own, as readers of such archives expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared_files import create_file, open_file
from tessera.llm.words import record_batches, rows

#: Smaller payloads are always stored, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1_000
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = pa.schema([("path", pa.string()), ("records", pa.int64())])
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add refers_to to ``pages`` (page_id, url, html): the page whose response has the same payload.

    It is null for responses: payloads under ``least_bytes`` and the largest page id of
    each payload. A null html is an empty payload.
    """
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    headers = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", digest.alias("digest"))
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = headers.join(originals.filter("copies > 1"), "digest").filter("page_id <> refers_to").drop("copies")
    return pages.withColumn("digest", digest).join(revisits.distinct(), ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` to archives under ``folder``.

    Returns the manifest (path, records). Only files that it lists count; a task that
    ran twice may leave another. Rows with a null page_id are left out, and other
    columns are ignored. Rows that repeat a page are all responses.
    """
    wanted = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").filter("page_id is not null")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    resolve_revisits(wanted, least_bytes).mapInArrow(
        lambda batches: record_batches(_write(batches, folder, date), _MANIFEST), "path string, records long"
    ).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or _name(page_id)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_name(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{_name(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def _name(page_id: int) -> str:
    return f"urn:x-page:{page_id}"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[tuple]:
    out, records = None, 0
    for page_id, url, html, refers_to in rows(batches, "page_id", "url", "html", "refers_to"):
        if out is None:
            path, out = create_file(folder, ".warc.gz")
        payload = (html or "").encode("utf-8", "surrogatepass")
        out.write(gzip.compress(record(page_id, url, payload, refers_to, date), compresslevel=3, mtime=0))
        records += 1
    if out is not None:
        out.close()
        yield path, records


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives in a manifest.

    Returns page_id, url, record_type, payload_bytes, payload_digest (hex), refers_to and
    payload, which is null for revisits; their size and digest are those of the page as
    it was fetched. A response whose payload doesn't match its digest is an error.
    """
    return manifest.repartition(max(1, manifest.count()), "path").mapInArrow(
        lambda batches: record_batches(_read(batches), _RECORDS, size=256),
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (path,) in rows(batches, "path"):
        with open_file(path) as file, gzip.GzipFile(fileobj=io.BufferedReader(file, 1 << 20)) as records:
            while records.readline():
                headers = _headers(records)
                block = io.BytesIO(records.read(int(headers["content-length"])))
                records.read(4)
                block.readline()
                length = int(_headers(block)["content-length"])
                digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                payload = block.read() if headers["warc-type"] == "response" else None
                if payload is not None and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
                    raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                yield (
                    _page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], length,
                    digest.hex(), _page(headers.get("warc-refers-to")), payload,
                )


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := lines.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(name: str | None) -> int | None:
    return int(name.strip("<>").rpartition(":")[2]) if name else None
