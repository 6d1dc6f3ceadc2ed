"""Web pages in WARC archives: writing, segmentation and reassembly.

A record longer than ``SEGMENT_BYTES`` is written as a first segment and
continuation records, which may end up in any archive file.  Reading groups the
segments by the record they originate from, orders them by segment number,
verifies the total length and decodes the chunked transfer framing.

Of pages with equal payloads, the one with the smallest id is stored as a
response and the others as ``revisit`` records that refer to it, without a
payload.  Among repeated rows of that page, one is the response.

Archives are written by Spark's text writer, one gzip file per task and row
limit, so they can live in any store Spark writes to.  A null html is an empty
payload.  A null page id is kept, and refers to any page only if no equal
payload has an id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.tables import stored

SEGMENT_BYTES = 16_384
CHUNK_CHARS = 4_096
#: Rows per archive file; with segments of bounded size this bounds a file too.
FILE_RECORDS = 2_000
END = "\r\n\r\n"

SEGMENT = "record string, kind string, number int, total long, refers string, block binary"
_SEGMENT_TYPES = pa.schema([
    ("record", pa.string()), ("kind", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
    ("refers", pa.string()), ("block", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: str) -> str:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def _record_id(page: int | None, digest: str, copy: int) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}:{copy}>"


def _cut(block: str) -> list[str]:
    """Parts of at most ``SEGMENT_BYTES`` bytes that end between characters."""
    data, parts, start = block.encode(), [], 0
    while len(data) - start > SEGMENT_BYTES:
        end = start + SEGMENT_BYTES
        while data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[start:end].decode())
        start = end
    return [*parts, data[start:].decode()]


def page_records(page: int | None, url: str | None, html: str, copy: int, first: int | None, revisit: bool,
                 date: str) -> list[str]:
    """The WARC records of one page."""
    payload = html.encode()
    digest = payload_digest(payload)
    own = _record_id(page, digest, copy)
    about = {
        "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        return [_record({
            "WARC-Type": "revisit", "WARC-Record-ID": own, **about, "WARC-Refers-To": _record_id(first, digest, 1),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http;msgtype=response"}, status + "\r\n")]
    chunks = [html[i : i + CHUNK_CHARS] for i in range(0, len(html), CHUNK_CHARS)]
    framed = "".join(f"{len(chunk.encode()):x}\r\n{chunk}\r\n" for chunk in [*chunks, ""])
    block = f"{status}Transfer-Encoding: chunked\r\n\r\n{framed}"
    parts = _cut(block)
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", "WARC-Record-ID": own, **about,
                         "Content-Type": "application/http;msgtype=response"}, block)]
    records = []
    for number, part in enumerate(parts, 1):
        origin = {"WARC-Type": "response", "WARC-Record-ID": own, **about,
                  "Content-Type": "application/http;msgtype=response"} if number == 1 else {
                  "WARC-Type": "continuation", "WARC-Record-ID": own.replace(">", f":{number}>"),
                  "WARC-Date": date, "WARC-Segment-Origin-ID": own}
        total = len(block.encode()) if number == len(parts) else None
        records.append(_record({**origin, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part))
    return records


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write one record (or its segments) per row of ``page_id``, ``url``, ``html``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    slim = stored(rows.select("page_id", "digest"), "page-digests")
    firsts = stored(
        slim.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    # One row per page and payload, so the join below adds no rows.
    repeats = stored(slim.join(firsts, "digest").distinct(), "repeats").withColumnRenamed("page_id", "page")
    copy = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    joined = rows.withColumn("copy", copy).join(
        repeats, (F.col("page_id").eqNullSafe(F.col("page"))) & (rows["digest"] == repeats["digest"]), "left")
    revisit = repeats["digest"].isNotNull() & ~(F.col("page_id").eqNullSafe(F.col("first")) & (F.col("copy") == 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                records = [
                    record for row in batch.slice(start, 200).to_pylist() for record in page_records(**row, date=date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["value"])

    (
        joined.select(F.col("page_id").alias("page"), "url", "html", "copy", "first", revisit.alias("revisit"))
        .mapInArrow(run, "value string").write.option("lineSep", END).option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_RECORDS).text(folder)
    )


def parse_archive(content: bytes) -> Iterator[dict[str, object]]:
    """Record segments of one gzip archive, with the origin's id as ``record``."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length or stream.read(4) != END.encode():
            raise ValueError(f"{headers['warc-record-id']}: the archive is cut off")
        total = headers.get("warc-segment-total-length")
        yield {
            "record": headers.get("warc-segment-origin-id", headers["warc-record-id"]), "kind": headers["warc-type"],
            "number": int(headers.get("warc-segment-number", 1)), "total": int(total) if total else None,
            "refers": headers.get("warc-refers-to"), "block": zlib.compress(block, 1),  # blocks travel compressed
        }


def dechunk(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _page_of(record: str) -> int | None:
    page = record.split(":")[2]
    return int(page) if page else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to`` and ``payload`` of every record.

    ``refers_to`` is the page a revisit refers to; its ``payload`` is null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, _SEGMENT_TYPES)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_TYPES)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, 200) for whole in batches for start in range(0, whole.num_rows, 200)):
            rows = []
            for row in batch.to_pylist():
                numbers = [part["number"] for part in row["parts"]]
                block = b"".join(zlib.decompress(part["block"]) for part in row["parts"])
                if numbers != list(range(1, len(numbers) + 1)) or row["total"] not in (None, len(block)) or (
                        len(numbers) > 1 and row["total"] is None):
                    raise ValueError(f"{row['record']}: segments are missing")
                revisit = row["refers"] is not None
                payload = None if revisit else dechunk(block)
                if not revisit and payload_digest(payload) != row["record"].split(":")[3]:
                    raise ValueError(f"{row['record']}: the payload does not match its digest")
                rows.append({
                    "page_id": _page_of(row["record"]), "record_type": "revisit" if revisit else "response",
                    "record": row["refers"] or row["record"], "refers_to": _page_of(row["refers"]) if revisit else None,
                    "payload": payload})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("record_type", pa.string()), ("record", pa.string()), ("refers_to", pa.int64()),
                ("payload", pa.binary())]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return (
        files.mapInArrow(parse, SEGMENT).groupBy("record")
        .agg(F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
             F.max("refers").alias("refers"))
        .mapInArrow(assemble, "page_id long, record_type string, record string, refers_to long, payload binary")
    )
