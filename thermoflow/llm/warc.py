"""WARC archives: written through Spark, read back record by record.

Every record is a gzip member of its own.  Pages whose payload another page
already holds become revisit records, which name that page and carry no body.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, stored, utf8_values

READ_BYTES = 1 << 16
# An archive ends with the record that reaches this size.
ARCHIVE_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member without content; it ends in a zero byte.
EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()
RECORD = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")


class BrokenRecord(ValueError):
    """An archive that ends early, frames a record wrongly or fails a digest."""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as an uncompressed WARC record; ``refers_to`` makes it a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", smallest_revisit: int = 1000, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per page into archives under the new folder ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes the one
    with the largest id keeps it and the others refer to it.  A null html is an
    empty payload; pages with a null id are always full records, and pages that
    share an id are separate ones.  Every task begins a new archive when one
    has ``archive_bytes``, so readers can hold an archive in memory.

    Spark's text writer stores the files, so any file system it knows will do
    and a lost task leaves nothing behind.  It ends every row with a separator:
    that is the zero byte that closes a gzip member, as its last four bytes are
    the content's size.  Where a record is too large for that, an empty member
    follows it.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.when(F.length("payload") >= smallest_revisit, F.sha2("payload", 256))
    pages = pages.withColumn("digest", F.when(F.col("page_id").isNotNull(), digest))
    digests = stored(pages.where("digest is not null").select("page_id", "digest"), "payload-digests")
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(holders, "digest").where("page_id != refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")]
            for page in zip(*columns):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record(*page, date)) + packer.flush()
                if member[-1]:
                    member += EMPTY_MEMBER
                yield pa.RecordBatch.from_arrays(
                    [pa.array([written // archive_bytes], pa.int64()), pa.array([member[:-1]], pa.binary())], ["archive", "member"])
                written += len(member)

    pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        work, "archive long, member binary").withColumn("member", F.col("member").cast("string")).write.partitionBy(
        "archive").option("lineSep", "\0").text(path)


def members(archive: bytes) -> Iterator[bytes]:
    """The content of each gzip member, decompressed in small steps; empty members are passed over."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, content = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise BrokenRecord("the archive ends within a record")
            step = view[at:at + READ_BYTES]
            content.append(unpacker.decompress(step))
            at += len(step) - len(unpacker.unused_data)
        if any(content):
            yield b"".join(content)


def parse_record(content: bytes) -> tuple:
    """Page id, type, url, payload size, hex SHA-1, id referred to and payload of one record, all verified."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    size = int(fields["content-length"])
    block, end = rest[:size], rest[size:]
    if len(block) != size or end != b"\r\n\r\n":
        raise BrokenRecord(f"record {fields.get('warc-record-id')} does not have its {size} bytes")
    if fields["warc-block-digest"] != "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise BrokenRecord(f"record {fields.get('warc-record-id')} does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
        raise BrokenRecord(f"the payload of {fields.get('warc-record-id')} does not match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return (page("warc-record-id"), fields["warc-type"], fields["warc-target-uri"] or None, length, digest.hex(),
            page("warc-refers-to"), None if revisit else payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; a broken record fails the job.

    Archives are spread over tasks by size and each is read from front to back.
    A revisit has no ``payload`` but its full digest and size; ``payloads=False``
    leaves the column out for all.
    """
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
        names = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for archive in batch.column("content"):
                for content in members(archive.as_buffer()):
                    row = parse_record(content)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v if payloads or n != "payload" else None], k)
                         for v, k, n in zip(row, kinds, names)], names)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(work, RECORD)
    return records if payloads else records.drop("payload")
