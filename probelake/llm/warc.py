"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, which allows random access from an index. Payloads are
deduplicated: each is stored once in a ``response`` record, and duplicates become ``revisit`` records.
Each task streams one archive at a time, so memory use stays low even with hot keys or large archives.
"""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    lit,
    nullif,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.llm.columns import RUN_BYTES, column, limit_arrow_batch_size
from probelake.llm.distribution import join_side
from probelake.sources.file_tasks import open_folder
from probelake.sources.filesystem import Folder, publishing

RESPONSE, REVISIT = "response", "revisit"

# Placeholders for a missing URL or capture timestamp.
NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _READ_BYTES = 16 + zlib.MAX_WBITS, 16 << 10


def write_archives(
    pages: DataFrame,
    destination: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
) -> None:
    """Publish a new directory of ``.warc.gz`` files with one record per row, using the UTF-8 HTML as the payload.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id
    becomes the response and the rest become revisits. Ids are integers, stored in the extension
    fields ``Page-ID`` and ``Refers-To-Page-ID``. Null ids sort last, and rows that tie for the
    smallest id are all written as responses.

    Null HTML becomes an empty payload, a null or empty URL becomes `NO_URL`, and a missing timestamp
    becomes `NO_DATE`. Whitespace, control and non-ASCII characters are percent-encoded in URLs.
    Other columns are ignored, and empty input produces an empty directory.
    """
    captures = pages.select(
        column(id_col).cast("long").alias("id"),
        coalesce(nullif(column(url_col), lit("")), lit(NO_URL)).alias("url"),
        (
            coalesce(_warc_date(column(time_col)), lit(NO_DATE))
            if time_col
            else lit(NO_DATE)
        ).alias("date"),
        coalesce(column(html_col).cast("binary"), lit(b"")).alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1, the digest stored in the records, has known collisions.
    keyed = captures.withColumn("key", unhex(sha2("payload", 256)))
    first_capture = F.min(
        struct(col("id").isNull().alias("is_nameless"), "id", "url", "date")
    ).alias("original")
    dedup_candidates = keyed.where(F.length("payload") >= min_revisit_bytes)
    groups = dedup_candidates.groupBy("key").agg(
        first_capture, count("*").alias("pages")
    )
    originals = join_side(
        groups.where("pages > 1").drop("pages"),
        text_bytes=octet_length("original.url") + 96,
    )
    revisit_target = when(~col("id").eqNullSafe(col("original.id")), col("original"))
    records = limit_arrow_batch_size(
        keyed.join(originals, "key", "left")
        .withColumn("original", revisit_target)
        .drop("key")
    )
    with publishing(pages.sparkSession, destination) as staging_dir:
        records.mapInArrow(
            partial(_write_archive, uri=Folder(pages.sparkSession, staging_dir).uri),
            "archive string",
        ).count()


def read_archives(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read each response and revisit in a directory's ``.warc.gz`` files as a `RECORD_SCHEMA` row.

    ``offset`` and ``length`` locate the record's gzip member. ``payload_bytes`` and the base32
    SHA-1 ``payload_digest`` describe the full payload, even for a revisit, whose ``payload`` is
    null. That column is omitted if ``payloads`` is False. Response digests are recomputed, and
    the query fails if one differs from the declared digest or if an archive is truncated.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(archive_dir)
    )
    read_partition = partial(
        _read_archives, uri=Folder(spark, archive_dir).uri, schema=schema
    )
    return files.select(substring_index("path", "/", -1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _warc_date(timestamp: Column) -> Column:
    utc_timestamp = convert_timezone(None, lit("UTC"), timestamp.cast("timestamp"))
    return concat(
        replace(substring(utc_timestamp.cast("string"), 1, 19), lit(" "), lit("T")),
        lit("Z"),
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a temp file next to the staging directory, then move it in, so a retried task overwrites its own archive."""
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    members = map(_gzip, map(_format_record, rows))
    if (first_member := next(members, None)) is None:
        return
    fs, root = open_folder(uri)
    temp_path = f"{root}-attempt-{uuid4().hex}"
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=RUN_BYTES
    ) as archive:
        archive.write(first_member)
        archive.writelines(members)
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def _gzip(record: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP)
    return compressor.compress(record) + compressor.flush()


def _format_record(capture: dict) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["id"],
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(capture: dict, digest: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference its response without reading it."""
    name = f"{capture['url']} {capture['date']} {capture['id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _read_archives(
    names: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(uri)
    rows, buffered_bytes = [], 0
    for filename in (name for batch in names for name in batch[0].to_pylist()):
        with fs.open_input_stream(
            f"{root}/{filename}", compression=None, buffer_size=RUN_BYTES
        ) as archive:
            try:
                for offset, length, record in _iter_gzip_members(archive):
                    if row := _parse_record(record):
                        rows.append(
                            {
                                "archive": filename,
                                "offset": offset,
                                "length": length,
                                **row,
                            }
                        )
                        buffered_bytes += len(record)
                    if buffered_bytes >= 8 * RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (ValueError, zlib.error) as error:
                raise ValueError(f"damaged archive {filename}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = [decompressor.decompress(data)]
        length = len(data)
        while not decompressor.eof:
            if not (data := archive.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), b"".join(chunks)
        offset += length - len(data)


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a dict. Return None for other record types."""
    fields, body = _parse_headers(record)
    content_length = int(fields.get("content-length", -1))
    if (
        not record.startswith(b"WARC/")
        or not 0 <= content_length <= len(body)
        or body[content_length:].strip()
    ):
        raise ValueError("a gzip member does not hold exactly one record")
    if (record_type := fields.get("warc-type")) not in (RESPONSE, REVISIT):
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        digest.upper() if algorithm.lower() == "sha1" and len(digest) == 32 else None
    )
    if record_type == RESPONSE:
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": _digest(payload),
            "payload": payload,
        }
        if declared_digest not in (None, payload_fields["payload_digest"]):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not match its digest"
            )
    else:
        payload_fields = {
            "payload_bytes": _get_int_field(http_headers, "content-length"),
            "payload_digest": declared_digest,
        }
    return payload_fields | {
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _get_int_field(fields, "page-id"),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's header fields, keyed by lowercase name, and its body. The start line is skipped."""
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
