"""Legacy ARC web archives to WARC, with repeated payloads stored once, and a WARC reader.

ARC files are read as rows of (path, content), such as ``spark.read.format("binaryFile")``
gives; WARC files are written by Spark's own text writer. Files may be gzipped. A file is
decoded as a stream, one record at a time, so memory holds the file and one record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of an ARC header line after the URL, by the version that the file declares.
ARC_FIELDS = {
    b"1": ("ip", "date", "type", "length"),
    b"2": ("ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS = ("record_id string, warc_type string, url string, warc_date string, ip string, "
           "content_type string, head binary, payload binary, payload_bytes bigint, "
           "payload_digest string")
READ_BACK = ("record_id string, warc_type string, url string, warc_date string, head binary, "
             "payload_bytes bigint, payload_digest string, refers_to string")
_BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record of an ARC file.

    The first record describes the file; its block starts with the version, which says how
    many fields the header lines have. URLs may hold spaces: fields are counted from the end.
    A line or block that does not fit the declared form raises ValueError.
    """
    stream, names = _opened(content), None
    at = 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        length = int(line.rsplit(b" ", 1)[-1])
        block = stream.read(length)
        at += length
        if len(block) != length:
            raise ValueError(f"the ARC record at byte {start} is cut short")
        if names is None:
            if block[:1] not in ARC_FIELDS:
                raise ValueError("the ARC file does not declare a known version")
            names = ARC_FIELDS[block[:1]]
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(names))
        if len(parts) <= len(names) and not line.startswith(b"filedesc:"):
            raise ValueError(f"the ARC header at byte {start} has too few fields")
        fields = dict(zip(("url", *names), (p.decode("utf-8", "replace") for p in parts)))
        yield start, fields, block


def warc_date(digits: str) -> str:
    """The ISO time of an ARC date, yyyyMMddHHmmss or its beginning; the epoch if unreadable."""
    full = digits + "00000101000000"[len(digits):]
    if len(full) != 14 or not full.isdigit():
        full = "19700101000000"
    d = full
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def as_warc(path: str, at: int, fields: dict[str, str], block: bytes) -> tuple:
    """The WARC equivalent of one ARC record, as a row of ``RECORDS``.

    The id is derived from the file and the position, so a task that runs again gives the same
    one. HTTP answers become responses, whose payload starts after the HTTP headers; the file's
    description becomes a warcinfo record, anything else a resource.
    """
    if fields["url"].startswith("filedesc:"):
        kind, content_type, head, payload = "warcinfo", "text/plain", b"", block
    elif block.startswith(b"HTTP/"):
        top, gap, payload = block.partition(b"\r\n\r\n")
        kind, content_type, head = "response", "application/http; msgtype=response", top + gap
    else:
        kind, content_type, head, payload = "resource", fields.get("type", ""), b"", block
    return (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>", kind, fields["url"],
            warc_date(fields.get("date", "")), fields.get("ip", ""), content_type, head, payload,
            len(payload), hashlib.sha256(payload).hexdigest())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row if isinstance(v, bytes))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                              zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                          zip(zip(*held), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (x.split() for x in ddl.split(", "))])


def convert_arc(files: DataFrame) -> DataFrame:
    """WARC records of ARC files given as (path, content); columns as in ``RECORDS``.

    Empty and NULL contents have no records. A damaged file fails the job with its position.
    """
    schema = _schema(RECORDS)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (as_warc(path.as_py(), *record) for batch in batches
                for path, content in zip(batch["path"], batch["content"])
                for record in arc_records(content.as_py() or b""))
        yield from _batches(rows, schema)

    return files.select("path", "content").mapInArrow(convert, RECORDS)


def revisits(records: DataFrame, order: str, min_bytes: int = 100) -> DataFrame:
    """Responses that repeat an earlier payload: record_id, refers_to.

    Of responses with equal payloads of at least ``min_bytes``, the one with the smallest
    ``order`` value (then record_id) is the original. Only ids and digests are shuffled.
    """
    small = records.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= min_bytes)
                          ).select("record_id", "payload_digest", F.col(order).alias("order"))
    first = small.groupBy("payload_digest").agg(
        F.min(F.struct(F.col("order").isNull(), "order", "record_id")).alias("first"))
    return (small.join(first, "payload_digest")
            .select("record_id", F.col("first.record_id").alias("refers_to"))
            .where("record_id != refers_to"))


def write_warc(records: DataFrame, repeats: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files; those in ``repeats`` become revisits.

    A revisit keeps the HTTP headers and names the record it refers to, but not the payload.
    """
    rows = records.join(repeats, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise(F.col("warc_type"))),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "warc_date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(F.col("ip") != "", F.concat(F.lit("WARC-IP-Address: "), "ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
        F.when(again, F.lit("WARC-Profile: "
                            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: "), "content_type"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit("\r\n"))
    (rows.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 20_000).text(path))


def warc_records(content: bytes) -> Iterator[tuple]:
    """Rows of ``READ_BACK`` for every record of a WARC file.

    A response's size and digest are taken from its payload itself, a revisit's from its
    headers.
    """
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record does not start with its version")
        named: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        length = int(named["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a WARC record is cut short")
        kind, head, payload = named["warc-type"], b"", block
        if named.get("content-type", "").startswith("application/http"):
            top, gap, payload = block.partition(b"\r\n\r\n")
            head = top + gap
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":
            http = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n") if b":" in x)
            declared = http.get(b"content-length", b"").strip()
            size = int(declared) if declared.isdigit() else None
            digest = named["warc-payload-digest"].partition(":")[2]
        yield (named["warc-record-id"], kind, named.get("warc-target-uri"), named["warc-date"],
               head, size, digest, named.get("warc-refers-to"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers, payload sizes and payload digests of all records of a folder of WARC files."""
    schema = _schema(READ_BACK)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for batch in batches for content in batch["content"]
                             for row in warc_records(content.as_py())), schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, READ_BACK)
