"""Web archives compressed record by record with a shared dictionary.

A Zstandard dictionary is built from a bounded sample of the records. Each
archive starts with a skippable frame that embeds it, so a file explains
itself; then every record is a frame of its own and can be read alone.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import sys
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shared import read_file, text_or_empty, write_file, written
from cohortlens.session import scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The skippable frame that holds a dictionary, by the WARC Zstandard format.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is built from at most so many records' first bytes.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Names one payload of one page; rows may repeat a page's id."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: the page as an HTTP response, or a revisit, which has
    headers only."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        # Line breaks would end the header.
        "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to, digest)}"]
        body = b""
    head += [f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, html: str = "html") -> bytes:
    """A dictionary from up to ``SAMPLE_RECORDS`` pages; empty if the sample
    is too small to build one."""
    import zstandard

    rows = pages.where(F.length(html) > 0).select(F.substring(html, 1, SAMPLE_BYTES)).limit(SAMPLE_RECORDS).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str | None = None, smallest: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder``, a fresh one on
    the shared storage by default, and return ``path, n_records, n_bytes``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the least id is stored in full; others refer to it. A null html is an empty
    payload, a null url an empty one. Rows that repeat an id are records of
    their own: another payload is kept beside the first, and repeats of the row
    with the least id are stored in full again, as is a page without an id. An
    empty table writes no file. All records carry the date of this call.
    Columns besides the three don't matter.
    """
    spark = pages.sparkSession
    folder = (folder or scratch_path(spark, "archives")).rstrip("/")
    dictionary = spark.sparkContext.broadcast(build_dictionary(pages))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = text_or_empty("html")
    pages = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    digests = pages.select("page_id", "digest", F.octet_length("html").alias("size"))
    # Only ids and digests are compared; the pages stay where they are.
    first = digests.groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = (
        digests.join(first.where((F.col("n") > 1) & (F.col("size") >= smallest)), ["digest", "size"])
        .where("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()
    )
    rows = pages.join(again, ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        batches = (b for b in batches if b.num_rows)
        if not (first := next(batches, None)):
            return
        words = dictionary.value
        known = zstandard.ZstdCompressionDict(words) if words else None
        pack = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=True).compress
        path, n = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst", 0

        def frames() -> Iterator[bytes]:
            nonlocal n
            if words:
                yield struct.pack("<II", DICTIONARY_FRAME, len(words)) + words
            for batch in itertools.chain([first], batches):
                for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    payload = html.encode()
                    n += 1
                    yield pack(record(page_id, url, payload, payload_digest(payload), refers_to, date))

        size = write_file(path, frames())
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n]), pa.array([size])], names=["path", "n_records", "n_bytes"])

    return written(rows.mapInArrow(write, "path string, n_records long, n_bytes long"), "archive-list")


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of one archive, frame by frame."""
    import zstandard

    with read_file(path) as file:
        head, known = file.read(8), None
        if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
            known = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
        else:
            file.seek(0)
        frames = zstandard.ZstdDecompressor(dict_data=known)
        rest = b""
        while True:
            frame, text = frames.decompressobj(), b""
            while not frame.eof:
                rest = rest or file.read(1 << 18)
                if not rest:
                    return
                text += frame.decompress(rest)
                rest = frame.unused_data if frame.eof else b""
            lines, _, body = text.partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
            yield headers, body[: int(headers["Content-Length"])]


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``; a revisit has an
    empty ``payload``, and the digest and length of what it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text.split(":")[2]) if text and text.split(":")[2] else None
        names, rows = [f.split()[0] for f in RECORDS.split(", ")], []
        make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], names=names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for h, body in read_records(path):
                    digest, body = h["WARC-Payload-Digest"].removeprefix("sha1:"), body.partition(b"\r\n\r\n")[2]
                    if h["WARC-Type"] == "response" and payload_digest(body) != digest:
                        raise ValueError(f"damaged record {h['WARC-Record-ID']} in {path}")
                    rows.append((number(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], number(h.get("WARC-Refers-To")), digest, int(h["X-Payload-Length"]), body))
                    if len(rows) >= 200:
                        yield make()
                        rows.clear()
        if rows:
            yield make()

    n = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(n).mapInArrow(read, RECORDS)


KINDS = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
