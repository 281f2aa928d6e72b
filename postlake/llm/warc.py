"""Read and write web archives in the WARC format (ISO 28500).

Files pass through Spark's built-in text data source as raw bytes, so any file system that Spark
supports can be used, and task retries do not produce duplicate output.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlake.llm.columns import with_lookup
from postlake.llm.texts import prepare_workers
from postlake.runtime import files
from postlake.runtime.scratch import materialize

PAGE_ID_FIELD = "page-id"

# Below this payload size, a revisit record saves no space over a full response.
MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "http_line": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_RECORD_DELIMITER = "\nWARC/"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1_000


def _record_id(capture_hash: bytes, type_code: int) -> str:
    """Build a deterministic record ID, so that any task can reference another page's response."""
    return f"<urn:uuid:{uuid.UUID(bytes=capture_hash[:15] + bytes([type_code]), version=4)}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARACTERS)


def _build_gzip_member(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))
    return gzip.compress(record, compresslevel=3, mtime=0)


def _serialize_page(page: dict, date: str) -> bytes:
    """Serialize a page as request, response (or revisit) and metadata records."""
    uri = _encode_uri(page["url"])
    response_id = _record_id(page["capture"], 0)

    def build_headers(
        record_type: str, type_code: int, content_type: str
    ) -> dict[str, str]:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["capture"], type_code),
        }
        headers |= {
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return headers | {"WARC-Concurrent-To": response_id} if type_code else headers

    response_headers = build_headers("response", 0, "application/http;msgtype=response")
    response_headers["WARC-Payload-Digest"] = f"sha256:{page['digest']}"
    response = _HTTP_RESPONSE_TEMPLATE % len(page["payload"])
    if page["first"] and page["first"]["capture"] != page["capture"]:
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first"]["capture"], 0),
            "WARC-Refers-To-Date": date,
        }
    else:
        response += page["payload"]

    host, _, path = uri.partition("://")[2].partition("#")[0].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return (
        _build_gzip_member(
            build_headers("request", 1, "application/http;msgtype=request"),
            request.encode(),
        )
        + _build_gzip_member(response_headers, response)
        + _build_gzip_member(
            build_headers("metadata", 2, "application/warc-fields"), metadata.encode()
        )
    )


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Serialize each page without its trailing NUL, which the text writer restores as ``lineSep``.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended, which does not affect the decompressed output.
    """

    def strip_trailing_nul(members: bytes) -> bytes:
        return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]

    for batch in batches:
        pages = (page.as_py() for page in batch.to_struct_array())
        lines = pa.array(
            (strip_trailing_nul(_serialize_page(page, date)) for page in pages),
            pa.binary(),
        )
        yield pa.record_batch({"line": lines})


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: dt.datetime | None = None
) -> None:
    """Write ``pages`` (page_id, url, html) as ``*.warc.gz`` files to a new directory.

    Each page produces a request, a response with the UTF-8 HTML as its payload, and a metadata
    record with its ID. Identical payloads of at least :data:`MIN_REVISIT_BYTES` are deduplicated:
    the page with the smallest ID gets the response, and the others get revisit records pointing
    to it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null IDs sort last.
    Duplicate rows are all written with the same record IDs, so they assemble into one capture.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    hashed_df = pages.select("page_id", F.make_valid_utf8("url").alias("url"), payload)
    hashed_df = hashed_df.withColumn("digest", F.sha2("payload", 256))
    capture_key = F.to_json(F.struct("page_id", "url", "digest"))
    hashed_df = hashed_df.withColumn("capture", F.unhex(F.sha2(capture_key, 256)))

    sort_key = F.struct(
        F.col("page_id").isNull().alias("unnumbered"), "page_id", "capture"
    )
    by_digest = hashed_df.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("pages")
    )
    duplicates = materialize(digest_stats.where("pages > 1").drop("pages"))
    output_df = with_lookup(
        hashed_df,
        F.col("digest"),
        duplicates.rows,
        duplicates.count,
        lambda first: {"first": first},
    )

    captured_utc = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    lines = output_df.mapInArrow(
        partial(_serialize_batches, date=f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "line binary",
    )
    lines.select(F.col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )

    fs, part_glob = files.resolve_hadoop_path(spark, f"{output_dir}/part-*.txt")
    for part_file in fs.globStatus(part_glob):
        target_path = part_file.getPath().toString().removesuffix(".txt") + ".warc.gz"
        if not fs.rename(
            part_file.getPath(), files.resolve_hadoop_path(spark, target_path)[1]
        ):
            raise OSError(f"could not create {target_path}")


def _parse_header_fields(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines into pairs, lowercasing names and joining folded lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in text.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def _parse_record(headers: list[tuple[str, str]], block: bytes) -> dict:
    header_map = dict(headers)
    record = {
        "record_id": header_map.get("warc-record-id"),
        "record_type": header_map.get("warc-type", "").lower(),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "target_uri": header_map.get("warc-target-uri", "").strip("<>") or None,
        "date": header_map.get("warc-date"),
        "fields": [],
    }
    content_type = header_map.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, _, block = block.partition(_BLANK_LINE)
        start_line, _, http_headers = http_head.partition(b"\r\n")
        record |= {
            "http_line": start_line.decode(errors="replace"),
            "fields": _parse_header_fields(http_headers),
        }
    elif content_type.startswith("application/warc-fields"):
        record["fields"], block = _parse_header_fields(block), b""
    if block or record["record_type"] == "response":
        digest = hashlib.sha256(block).hexdigest()
        record |= {
            "payload": block,
            "payload_bytes": len(block),
            "payload_digest": digest,
        }
    return record


def _iter_file_records(fragments: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from the fragments of a file split on the record delimiter.

    The delimiter can also occur in a payload, so fragments are rejoined up to Content-Length.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        raw_headers, _, block = fragment.partition(_BLANK_LINE)
        headers = _parse_header_fields(raw_headers)
        content_length = dict(headers).get("content-length", "")
        if not content_length.isdecimal():
            yield _parse_record(headers, b"") | {"error": "no valid Content-Length"}
            continue
        parts = [block]
        remaining_bytes = int(content_length) - len(block)
        while (
            remaining_bytes > 0 and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            remaining_bytes -= len(_RECORD_DELIMITER) + len(next_fragment)
        record = _parse_record(
            headers, _RECORD_DELIMITER.encode().join(parts)[: int(content_length)]
        )
        yield record | {"error": "cut off"} if remaining_bytes > 0 else record


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fragments = (
        (file, fragment)
        for batch in batches
        for file, content in zip(batch["file"].to_pylist(), batch["content"])
        for fragment in content.as_py().split(_RECORD_DELIMITER.encode())
    )
    buffer, buffer_bytes = [], 0
    for file, file_fragments in groupby(fragments, itemgetter(0)):
        for record in _iter_file_records(map(itemgetter(1), file_fragments)):
            buffer.append(record | {"file": file})
            buffer_bytes += _RECORD_OVERHEAD_BYTES + record.get("payload_bytes", 0)
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read a directory's ``*.warc.gz`` and ``*.warc`` files, one row per record.

    The output follows :data:`RECORD_SCHEMA`. ``fields`` holds the HTTP headers of a request or
    response, or the fields of a metadata record. ``payload`` is the raw body, stored with its size
    and hex SHA-256 digest; all three are null for non-response records without a body. Malformed
    records have ``error`` set and do not abort the read.

    Each compressed file is streamed by a single task, regardless of size. Uncompressed files are
    loaded fully into memory.
    """
    prepare_workers(spark)

    def read_files(pattern: str, **options: object) -> DataFrame:
        lines = spark.read.text(
            input_dir, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        content = F.col("value").cast("binary").alias("content")
        return lines.select(F.col("_metadata.file_path").alias("file"), content)

    sources = read_files("*.warc.gz", lineSep=_RECORD_DELIMITER), read_files(
        "*.warc", wholetext=True
    )
    return DataFrame.union(*sources).mapInArrow(
        _parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
