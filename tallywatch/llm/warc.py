"""Read and write WARC 1.1 archives, deduplicating identical payloads as revisit records.

Each record is a separate gzip member, so it can be fetched by offset. All I/O goes through Spark's
built-in writer and reader, so any Hadoop file system works and a failed task leaves no partial
output.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.words import SLICE_BYTES, SLICE_ROWS, iter_text_slices
from tallywatch.operators.skew import skew_join
from tallywatch.sources.files import FileSystemPath
from tallywatch.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# Header values and delimiters defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_PLACEHOLDER_URL = "about:blank"
_INFLATE_BYTES = 16 * 1024

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    file_records: int = 10_000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest ID becomes a response and the rest become revisits
    that refer to it. Smaller payloads are always responses. `captured_at` is a timezone-naive UTC
    timestamp; null defaults to the Unix epoch. Each file holds at most `file_records` records,
    which limits how much a reader loads at once.

    Null HTML becomes an empty payload, and a null or empty URL is written as "about:blank". Spaces
    and control characters in URLs are percent-encoded. Duplicate rows produce duplicate records.
    Rows with a null ID are never the target of a revisit. Other columns are ignored.
    """
    timestamp = F.coalesce(
        captured_at.cast("timestamp_ntz"), F.expr("timestamp_ntz'1970-01-01'")
    )
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    originals_df = materialize(
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    members_df = skew_join(captures_df, originals_df, "content_key", "left").mapInArrow(
        _compress_records, "member binary"
    )
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", file_records).text(
        output_dir, "none", lineSep="\0"
    )
    FileSystemPath(pages_df.sparkSession, output_dir).change_suffixes(
        ".txt", ".warc.gz"
    )


def read_warc(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a directory's `.warc` and `.warc.gz` files.

    Each row has the record's `url`, unparsed `captured_at`, `record_type`, the size and base32
    SHA-1 of the full payload, its location (`file`, `offset`, `length`) and, for responses, the raw
    `payload`. `page_id` and `refers_to` are null for archives written by other tools.
    Each task loads one file at a time. A truncated file or a payload digest mismatch raises an
    error. A directory with no records returns an empty DataFrame.
    """
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    archives_df = files_df.select(
        F.substring_index("path", "/", -1).alias("file"), "content"
    )
    parse_batches = partial(_iter_capture_batches, with_payloads=with_payloads)
    captures_df = archives_df.mapInArrow(
        parse_batches, from_arrow_schema(_CAPTURE_SCHEMA)
    )
    return captures_df if with_payloads else captures_df.drop("payload")


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(page: dict[str, Any]) -> bytes:
    """Serialize a page as a WARC response or revisit record."""
    page_id = page["page_id"]
    payload = page["payload"]
    digest = _payload_digest(page["payload"])
    is_revisit = page["original"] not in (None, page_id)
    url = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
    )
    if page_id is None:
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {page['date']} {digest}").urn
    else:
        record_id = f"urn:page:{page_id}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{page['original']}>"
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each page's record into a gzip member and strip its trailing zero byte.

    The text writer restores that byte as the line separator. A member ends with the most
    significant byte of its uncompressed size, which is zero below 16 MiB. Larger members are
    followed by an empty member, which also ends in zero.
    """

    def compress_page(page: dict[str, Any]) -> bytes:
        compressed = gzip.compress(_serialize_record(page), compresslevel=4, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        for row_slice in iter_text_slices(batch["payload"]):
            members = [compress_page(page) for page in batch[row_slice].to_pylist()]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at `start`, returning its fields by lowercase name and the body offset."""
    end = data.find(_BLANK_LINE, start)
    end = len(data) if end < 0 else end
    pairs = (
        line.partition(":")
        for line in data[start:end].decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, end + len(
        _BLANK_LINE
    )


def _iter_uncompressed_records(
    data: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (offset, length, fields, block) for each record in uncompressed WARC data."""
    offset = 0
    while offset < len(data):
        fields, start = _parse_header(data, offset)
        end = start + int(fields.get("content-length", 0))
        if not data.startswith(b"WARC/", offset) or not data.startswith(
            _BLANK_LINE, end
        ):
            raise ValueError("a record is cut off or malformed")
        yield offset, end + len(_BLANK_LINE) - offset, fields, data[start:end]
        offset = end + len(_BLANK_LINE)


def _iter_gzipped_records(
    content: memoryview,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Like `_iter_uncompressed_records`, but offset and length refer to the gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        end = offset
        while not decompressor.eof:
            chunk = content[end : end + _INFLATE_BYTES]
            if not chunk:
                raise ValueError("a record is cut off or malformed")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        for *_, fields, block in _iter_uncompressed_records(b"".join(parts)):
            yield offset, end - offset, fields, block
        offset = end


def _parse_capture(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    """Extract the page metadata and payload from a response or revisit record."""
    headers, body_start = (
        _parse_header(block, 0) if block.startswith(b"HTTP/") else ({}, 0)
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    if fields["warc-type"] == RESPONSE:
        payload = block[body_start:]
        size = len(payload)
        digest = _payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError("a payload does not match its digest")
    else:
        size = (
            int(headers["content-length"])
            if headers.get("content-length", "").isdecimal()
            else None
        )
        payload, digest = None, declared_digest

    def parse_page_id(field_name: str) -> int | None:
        match = _PAGE_RECORD_ID.fullmatch(fields.get(field_name, ""))
        return int(match[1]) if match else None

    return {
        "page_id": parse_page_id("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "refers_to": parse_page_id("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_file_captures(filename: str, content: memoryview) -> Iterator[dict[str, Any]]:
    records = (
        _iter_gzipped_records(content)
        if filename.endswith(".gz")
        else _iter_uncompressed_records(bytes(content))
    )
    try:
        for offset, length, fields, block in records:
            if fields.get("warc-type") in (RESPONSE, REVISIT):
                yield _parse_capture(fields, block) | {
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
    except (ValueError, zlib.error) as error:
        raise ValueError(f"The archive {filename} is damaged: {error}") from error


def _iter_capture_batches(
    batches: Iterable[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for filename, content in zip(batch["file"].to_pylist(), batch["content"]):
            for capture in _iter_file_captures(
                filename, memoryview(content.as_buffer())
            ):
                buffer.append(capture if with_payloads else capture | {"payload": None})
                buffered_bytes += len(buffer[-1]["payload"] or b"")
                if buffered_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)
