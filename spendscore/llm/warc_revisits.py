"""WARC archives whose repeated payloads are kept once, with revisit records.

Only headers travel to find the repeats: the digests of all payloads are counted,
and of a repeated one the largest record id becomes the response that the others
refer to. That table goes to the records, not the records to it. They are then
written with fresh headers, a revisit record naming its response and holding no
payload.

Every record is a gzip member of its own, as the format advises, so that readers
can jump to it. Spark's text writer puts the members into files: a member ends with
the high byte of its length, which is zero below 16 MB, and that byte is what the
writer sets after each row.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.textscan import in_small_batches
from spendscore.session import checkpoint_dir, materialize
from spendscore.sources.tables import read_table

LINE = "\r\n"
#: About how many bytes go into one archive at most.
ARCHIVE_BYTES = 32_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The answer that a page came with, as far as it is known.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
#: Most repeated digests that are sent to every task; more are joined by shuffle.
BROADCAST_DIGESTS = 1_000_000


def repeated_payloads(records: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """The digests that several of ``records`` have, with the largest id of each as ``response_id``."""
    counts = records.groupBy(digest_col).agg(F.max(id_col).alias("response_id"), F.count(F.lit(1)).alias("records"))
    return counts.filter("records > 1").drop("records")


def record(page: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the two line breaks that end it; a revisit if it refers to another page."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", uri or ""),  # a line break would start a new header
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE, "Payload-Length": len(payload)}
        payload = b""
    headers["Content-Length"] = len(HTTP) + len(payload)
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    return b"".join([LINE.join(lines).encode(), HTTP, payload, LINE.encode() * 2])


def member(content: bytes) -> bytes:
    """``content`` as a gzip member without its last byte, which is zero."""
    out = gzip_bytes(content)
    return (out if out[-1] == 0 else out + gzip_bytes(b""))[:-1]


def gzip_bytes(content: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(content) + packer.flush()


def write_archives(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, path: str, date: str | None = None) -> None:
    """Writes one record per row to compressed archives under the new folder ``path``.

    ``date`` (UTC, as in 2026-07-01T00:00:00Z) is when the pages were captured, by
    default now. A NULL payload, address or id is written as empty. Rows that repeat
    an id and its payload are responses all. An empty table gives no records.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = materialize(repeated_payloads(rows, "id", "digest"))
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_DIGESTS else repeated
    refers_to = F.when(~F.col("response_id").eqNullSafe(F.col("id")), F.col("response_id"))
    rows = rows.join(repeated, "digest", "left").select("id", "uri", "payload", refers_to.alias("refers_to"))
    average = pages.agg(F.avg(F.octet_length(payload_col))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, uris, responses = (batch.column(i).to_pylist() for i in (0, 1, 3))
            payloads = (value.as_py() for value in batch.column(2).cast(pa.binary()))
            members = [member(record(*row, date)) for row in zip(ids, uris, payloads, responses, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    packed = in_small_batches(rows).mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    packed.write.option("maxRecordsPerFile", int(ARCHIVE_BYTES / (average + 500)) + 1).option("lineSep", "\0").text(path)


def _number(urn: str | None) -> int | None:
    found = re.search(r"-?\d+", urn or "")
    return int(found[0]) if found else None


def _parsed(archive: bytes) -> Iterator[tuple]:
    """The records of one unpacked archive: id, type, digest, length of the payload, and id referred to."""
    view, at = memoryview(archive), 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in archive[at:end].decode().split(LINE)[1:])
        start, at = archive.index(b"\r\n\r\n", end + 4) + 4, end + 4 + int(headers["Content-Length"])
        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(view[start:at]).digest()).decode() != stated:
            raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
        length = int(headers.get("Payload-Length", at - start))
        yield _number(headers["WARC-Record-ID"]), headers["WARC-Type"], stated, length, _number(headers.get("WARC-Refers-To"))
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: page_id, record_type, payload_digest, payload_bytes, refers_to.

    The payload of every response is checked against its digest. A revisit has
    the payload length of the response that it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(_parsed(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())).read()))
                if rows:
                    columns = zip(zip(*rows, strict=True), types, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    names = ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to deduplicated archives in the shared folder, and read back from them."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(read_table(spark, data_dir, "pages"), "page_id", "url", "html", path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
