"""WARC archives: writing page captures, reading archives back and assembling the records of each capture."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: RFC 4648's alphabet in place of the digits that number conversion gives.
BASE32 = ("0123456789abcdefghijklmnopqrstuv".upper(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
BATCH_BYTES = 16 << 20
RECORD = {"record_id": "string", "record_type": "string", "concurrent_to": "string", "target_uri": "string",
          "payload_digest": "string", "fields": "string", "payload": "binary"}


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in base32: ten hexadecimal digits make eight digits each."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), *BASE32)


def record(kind: str | Column, record_id: Column, named: dict[str, Column], block: Column) -> Column:
    """A record as text; header fields that are null are left out."""
    head = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
            F.concat(F.lit("WARC-Record-ID: "), record_id),
            *(F.concat(F.lit(f"{name}: "), value) for name, value in named.items()),
            F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *head), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, date: str, per_file: int = 20_000) -> None:
    """Write request, response (or revisit) and metadata records for each row of `page_id`, `url` and `html`.

    The payload is the html in UTF-8, empty for null. Among captures with equal
    payloads, those with the smallest page_id are responses; the others are
    revisits without a payload that name the first page in their metadata. The
    files are gzip-compressed archives of up to `per_file` captures.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    # Nulls sort first: a page without an id is the first of its payload.
    order = F.struct(F.col("page_id").isNotNull().alias("known"), F.col("page_id").alias("page_id"))
    repeated = (rows.groupBy("digest").agg(F.min(order).alias("first"), F.max(order).alias("last"))
                .where("first <> last").withColumnRenamed("digest", "of"))
    known = rows.join(repeated, F.col("digest") == F.col("of"), "left")
    revisit = F.col("first").isNotNull() & (order != F.col("first"))
    urn = lambda: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    named = known.withColumns({"revisit": revisit, "capture": urn(), "request": urn(), "metadata": urn()})

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    about = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    profile = F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    facts = F.concat(F.concat_ws(CRLF, F.concat(F.lit("page: "), F.col("page_id").cast("string")), F.when(
        F.col("revisit"), F.concat(F.lit("refers-to-page: "), F.col("first.page_id").cast("string")))), F.lit(CRLF))
    response = record(
        F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("capture"),
        about | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "WARC-Profile": profile,
                 "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))))
    linked = about | {"WARC-Concurrent-To": F.col("capture")}
    request = record("request", F.col("request"), linked | {"Content-Type": F.lit("application/http; msgtype=request")},
                     F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = record("metadata", F.col("metadata"), linked | {"Content-Type": F.lit("application/warc-fields")}, facts)
    # The text writer ends each row with the two line ends that close a record.
    text = F.concat_ws(CRLF * 2, request, response, metadata)
    (named.select(text.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive in the order of RECORD; `fields` is the head of an HTTP block or a whole other one."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            head[name.strip().lower()] = value.strip().decode()
        size = int(head[b"content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {head.get(b'warc-record-id')} ends after {len(block)} of {size} bytes")
        fields, payload = block, None
        if head.get(b"content-type", "").startswith("application/http"):
            fields, _, payload = block.partition(b"\r\n\r\n")
        yield (head.get(b"warc-record-id"), head.get(b"warc-type"), head.get(b"warc-concurrent-to"),
               head.get(b"warc-target-uri"), head.get(b"warc-payload-digest"), fields.decode(errors="replace"), payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in a folder, gzip-compressed or not."""
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string()) for name, kind in RECORD.items()])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content.as_buffer())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows, size = [], 0
                for row in parse_records(gzip.GzipFile(fileobj=raw) if packed else raw):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{name} {kind}" for name, kind in RECORD.items()))


def field(fields: Column, name: str) -> Column:
    """The value of a line `name: value` in a block, null if there is none."""
    return F.nullif(F.regexp_extract(fields, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with the records that are concurrent to it.

    Returns `capture_id`, `target_uri`, and the structs `response`, `request`
    and `metadata`. Records without a partner leave the struct null; a request
    or metadata record that names no capture in the archives has no row.
    """
    def of(kind: str) -> DataFrame:
        return records.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("capture_id"), F.struct("record_id", "fields").alias(kind))

    captures = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "target_uri",
        F.struct("record_type", "payload_digest", "fields", "payload").alias("response"))
    return captures.join(of("request"), "capture_id", "left").join(of("metadata"), "capture_id", "left")
