"""Web pages as WARC archives: writing with revisit records, and a reader that salvages damage."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import new_work_dir

END = "\r\n\r\n"
SMALLEST_REVISIT = 1000
#: Largest payload, in bytes, of the pages that go together, and how many of them a file may hold.
#: So a file of several records has at most 64 MB of payloads.
FILE_SIZES = [(1 << 16, 1000), (1 << 20, 64), (None, 1)]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What a record or a compressed member can start with.
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: dt.datetime | None = None,
) -> None:
    """Write one record per page into the new folder ``path``, dated ``date`` (now, if not given).

    Of pages with equal payloads of at least 1,000 bytes the one with the
    largest id is stored, as a response; the others are revisits of it and
    carry the payload's digest and length only. NULL html is an empty payload;
    repeated rows are records of their own. Large pages get files of their own.
    """
    written = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    size = F.coalesce(F.octet_length(html_col), F.lit(0))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20]", "%20").alias("uri"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload"),
        size.alias("size"),
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    # Written before the join, so that Spark knows its size: a small table is broadcast and no
    # payload is shuffled; beside a large one the pages of a very common payload can be split.
    repeated = new_work_dir(pages.sparkSession, "repeated")
    (
        rows.where(F.col("size") >= SMALLEST_REVISIT)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
        .write.parquet(repeated)
    )
    stored = pages.sparkSession.read.parquet(repeated)
    # Small pages are no revisits; their own ids spread them over the tasks.
    same = F.when(F.col("size") >= SMALLEST_REVISIT, F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("id"), F.lit(0))))
    revisit = F.col("stored").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("id"),
        F.lit(f"WARC-Date: {written}\r\nWARC-Target-URI: "), F.col("uri"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("stored"))).otherwise(""),
        F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string")), F.lit(END),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    smallest = 0
    for largest, records in FILE_SIZES:
        some = rows.where((F.col("size") >= smallest) & (F.lit(largest is None) | (F.col("size") < (largest or 0))))
        writer = some.withColumn("same", same).join(stored, "same", "left").select(record.alias("value")).write
        writer.mode("append").option("lineSep", END).option("maxRecordsPerFile", records).text(path)
        smallest = largest


def member_at(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the compressed member at ``at``; None if it is damaged or cut off.

    It is read in growing slices, so the rest of a large archive is not copied for each member.
    """
    member, parts, view, end, size = zlib.decompressobj(31), [], memoryview(data), at, 1 << 13
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(view[end : end + size]))
            end, size = min(end + size, len(data)), min(2 * size, 1 << 20)
    except zlib.error:
        return None
    return (b"".join(parts), end - len(member.unused_data)) if member.eof else None


def record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the record at ``at``; None if any check fails."""
    version = _VERSION.match(data, at)
    body = data.find(END.encode(), at)
    if not version or body < 0:
        return None
    lines = data[version.end() : body].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length):
        return None
    payload = data[body + 4 : (end := body + 4 + int(length))]
    if data[end : end + 4] != END.encode():
        return None
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
        if hashlib.sha1(payload).hexdigest() != digest[5:]:
            return None
    return headers, payload, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Offset, length, headers and payload of every valid record; headers are None for a gap.

    Where neither a valid record nor a complete compressed member starts, the
    bytes up to the next possible start are given up as a gap, and so on.
    """
    at = gap = 0
    while at < len(data):
        found, end = [], at
        if data.startswith(b"\x1f\x8b\x08", at):
            if member := member_at(data, at):
                inner, end = member
                found = [(at, end - at, headers, payload) for _, _, headers, payload in salvage(inner)]
        elif record := record_at(data, at):
            end = record[2]
            found = [(at, end - at, *record[:2])]
        if end > at:
            if gap < at:
                yield gap, at - gap, None, b""
            yield from found
            at = gap = end
        else:
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap < at:
        yield gap, at - gap, None, b""


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in a folder, and the byte gaps between them.

    ``record_type`` is ``gap`` for bytes that belong to no valid record; those
    rows only have ``file``, ``offset`` and ``length``. Archives may be plain
    or made of compressed members. Without ``with_payload`` that column is NULL.
    """
    names = ["file", "offset", "length", "record_type", "page_id", "refers_to", "uri", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def page(headers: dict[str, str], name: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))
        return int(number[1]) if number else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for offset, length, headers, payload in salvage(content.as_py()):
                    if headers is None:
                        rows.append((file.as_py(), offset, length, "gap", *[None] * 6))
                        continue
                    revisit = headers.get("warc-type") == "revisit"
                    size = headers.get("warc-payload-length", "") if revisit else str(len(payload))
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append(
                        (
                            file.as_py(), offset, length, headers.get("warc-type"), page(headers, "warc-record-id"),
                            page(headers, "warc-refers-to"), headers.get("warc-target-uri"),
                            digest if revisit else hashlib.sha1(payload).hexdigest(),
                            int(size) if size.isdigit() else None, payload if with_payload else None,
                        )
                    )
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = (
        "file string, offset long, length long, record_type string, page_id long, refers_to long, uri string, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    return files.mapInArrow(parse, schema)
