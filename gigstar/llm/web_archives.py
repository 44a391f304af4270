"""Write web pages as WARC archives in which equal payloads are stored once, and read them back."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigstar.llm.storage import written

#: Records end with this; it is written as the separator of a text file's lines.
RECORD_END = "\r\n\r\n"

#: An archive holds this many records at most, and fewer if pages of mean size would then fill more than ``ARCHIVE_BYTES``.
RECORDS_PER_FILE = 10_000
ARCHIVE_BYTES = 256 << 20


def _headers(first: str, *fields: tuple[str, Column]) -> Column:
    """A header block; fields whose value is null are left out."""
    return F.concat(F.lit(first + "\r\n"), *(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields), F.lit("\r\n"))


def payload_headers(pages: DataFrame) -> DataFrame:
    """Id, SHA-1 digest and size of each page's payload."""
    payload = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Ids and digests of pages that repeat a payload, with ``original``, the largest id that has this payload.

    Digests are combined before the shuffle; the join after it can split a
    digest that many pages share.
    """
    headers = headers.filter(F.col("size") >= min_bytes)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    return headers.join(originals, "digest").filter("page_id != original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, at: datetime | None = None) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzipped WARC files in a new folder.

    Of the pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest id becomes a response record; the others become revisit
    records that refer to it and hold no payload. All other pages are
    responses. A null payload is empty. A null url is left out of the record;
    white space in urls is written as %20. Rows with equal ids each give a
    record. Rows without an id are responses under a random record id. Other
    columns are ignored.

    Headers and revisits are written first. Spark then knows how large the
    revisits are, and shuffles payloads only if they are too many to be sent
    to every task.
    """
    headers = written(payload_headers(pages), "payload-headers")
    revisits = written(resolve_revisits(headers, min_bytes), "revisits").select(F.col("page_id").alias("revisit_id"), "digest", "original")
    mean = headers.agg(F.avg("size")).first()[0] or 0
    per_file = max(1, min(RECORDS_PER_FILE, int(ARCHIVE_BYTES / (mean + 1))))
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html").join(revisits, (F.col("page_id") == F.col("revisit_id")) & (F.sha1(payload) == F.col("digest")), "left")
    revisit = F.col("original").isNotNull()
    http = _headers("HTTP/1.1 200 OK", ("Content-Type", F.lit("text/html; charset=UTF-8")), ("Content-Length", F.octet_length(payload)))
    block = F.concat(http, F.when(revisit, "").otherwise(payload))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record = F.concat(
        _headers(
            "WARC/1.1",
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
            ("WARC-Date", F.lit((at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload))),
            ("WARC-Refers-To", name(F.col("original"))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", F.octet_length(block)),
        ),
        block,
    )
    rows.select(record.alias("record")).write.option("maxRecordsPerFile", per_file).text(path, compression="gzip", lineSep=RECORD_END)


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an archive, by the lengths that the headers state."""
    def fields(stream: BinaryIO) -> dict[str, str]:
        lines = iter(stream.readline, b"\r\n")
        next(lines)  # the protocol's version, or the status
        return dict(line.decode().removesuffix("\r\n").split(": ", 1) for line in lines)

    while archive.peek(1):
        warc = fields(archive)
        block = io.BytesIO(archive.read(int(warc["Content-Length"])))
        yield warc, fields(block), block.read()
        archive.read(len(RECORD_END))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full
    payload: of a response they are taken from the payload itself, of a revisit from
    its headers. ``refers_to`` is the page that holds a revisit's payload.
    Records that don't name a page have a null ``page_id``. Archives are
    unpacked a record at a time.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: int(name[len("<urn:page:") : -1]) if name and name.startswith("<urn:page:") else None
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for warc, http, payload in records(gzip.open(io.BytesIO(archive.as_py()))):
                    full = warc["WARC-Type"] == "response"
                    rows.append({
                        "page_id": page(warc["WARC-Record-ID"]),
                        "url": warc.get("WARC-Target-URI"),
                        "payload_bytes": len(payload) if full else int(http["Content-Length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if full else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": warc["WARC-Type"],
                        "refers_to": page(warc.get("WARC-Refers-To")),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
