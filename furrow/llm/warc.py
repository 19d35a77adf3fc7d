"""Read and write web pages as WARC 1.1 archives.

Spark builds and parses the records; Python only handles the gzip framing. Files are written through Spark's output
committer, so any file system is supported and failed tasks leave no partial output.
"""

import re
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    replace,
    sha2,
    struct,
    substring_index,
    timestamp_seconds,
    to_csv,
    when,
)

from furrow.folders import Folder
from furrow.llm.frames import broadcast_if_small
from furrow.llm.words import or_empty
from furrow.operators.joins import lookup_join
from furrow.session import materialize

SUFFIX = ".warc.gz"

# Identifiers and delimiters defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
}
_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_GZIP_WBITS = zlib.MAX_WBITS | 16

_PLACEHOLDER_URL = "about:invalid"
_READ_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20
_MAX_CONCURRENT_RENAMES = 32

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    compression_level: int = 4,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to archives of about `archive_bytes` in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the lowest id is stored as a response and the rest as revisits. Rows with a null id are always
    responses, and duplicate rows produce duplicate records. Each record is a separate gzip member.

    `captured_at` names the capture timestamp column; missing or null timestamps default to the Unix epoch.
    Line breaks, tabs and spaces in URLs are percent-encoded. Other columns are ignored.
    """
    payload = or_empty("html").cast("binary")
    capture_time = col(captured_at).cast("timestamp") if captured_at else lit(None)
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(capture_time, timestamp_seconds(lit(0))).alias("captured_at"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits_df = _find_revisits(pages.filter(length("payload") >= min_revisit_bytes))
    records_df = pages.join(
        broadcast_if_small(revisits_df), ["page_id", "digest"], "left"
    ).select(_build_record().alias("record"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, buffered_bytes = [], 0
        for record in (record for batch in batches for record in batch["record"]):
            members.append(
                zlib.compress(record.as_buffer(), compression_level, _GZIP_WBITS)
            )
            buffered_bytes += len(members[-1])
            if buffered_bytes >= archive_bytes:
                yield _build_archive_row(members)
                members, buffered_bytes = [], 0
        if members:
            yield _build_archive_row(members)

    archives_df = records_df.mapInArrow(compress, "archive binary").select(
        col("archive").cast("string")
    )
    archives_df.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep="\0"
    )
    _rename_to_warc(Folder(pages.sparkSession, path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the `.warc.gz` files in `path`. Each file must fit in task memory.

    Returns `archive`, the `offset` of the record's gzip member, `record_type`, `page_id`, `url`, `captured_at`,
    `payload`, `payload_bytes`, `payload_digest` and `refers_to`. A revisit has a null payload but reports the size
    and digest of the original. Ids are null in archives written by other tools. A corrupt archive raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    raw_df = files_df.select("_metadata.file_name", "content").mapInArrow(
        _split_archives,
        "archive string, offset long, header string, http_header string, payload binary",
    )
    is_response = col("record_type") == "response"
    declared_digest = substring_index(
        _extract_header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return (
        raw_df.withColumn("record_type", _extract_header_field("header", "WARC-Type"))
        .filter(col("record_type").isin("response", "revisit"))
        .select(
            "archive",
            "offset",
            "record_type",
            _parse_page_id(_extract_header_field("header", "WARC-Record-ID")).alias(
                "page_id"
            ),
            nullif(
                _extract_header_field("header", "WARC-Target-URI"),
                lit(_PLACEHOLDER_URL),
            ).alias("url"),
            _extract_header_field("header", "WARC-Date")
            .try_cast("timestamp")
            .alias("captured_at"),
            when(is_response, col("payload")).alias("payload"),
            when(is_response, length("payload").cast("long"))
            .otherwise(
                _extract_header_field("http_header", "Content-Length").try_cast("long")
            )
            .alias("payload_bytes"),
            when(is_response, sha2("payload", 256))
            .otherwise(declared_digest)
            .alias("payload_digest"),
            _parse_page_id(_extract_header_field("header", "WARC-Refers-To")).alias(
                "refers_to"
            ),
        )
    )


def _rename_to_warc(folder: Folder) -> None:
    """Rename `.txt` files to `.warc.gz`. Runs concurrently because each rename is a slow copy on object stores."""

    def rename(name: str) -> None:
        (folder / name).publish_as(folder / (name.removesuffix(".txt") + SUFFIX))

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(rename, [name for name in folder.names() if name.endswith(".txt")])
        )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages with duplicate payloads and the original each `refers_to`. Only ids and digests are shuffled."""
    digests_df = materialize(pages.select("page_id", "digest"))
    id_bounds_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates_df = materialize(
        id_bounds_df.filter(col("refers_to") < col("last")).drop("last")
    )
    return materialize(
        lookup_join(digests_df, duplicates_df, ["digest"])
        .filter(col("page_id") > col("refers_to"))
        .distinct()
    )


def _build_record() -> Column:
    is_revisit = col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce("url", lit(_PLACEHOLDER_URL))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": to_csv(struct("captured_at"), _UTC_TIMESTAMP_OPTIONS),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields), http_header, body, lit(_BLANK_LINE)
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws(_CRLF, lit(first_line), *lines).cast("binary"), lit(_BLANK_LINE)
    )


def _extract_header_field(header_col: str, field_name: str) -> Column:
    return regexp_extract(header_col, rf"(?i)\n{field_name}:[ \t]*([^\r\n]*)", 1)


def _record_id(id_col: str) -> Column:
    return concat(
        lit("<urn:furrow:page:"),
        or_empty(col(id_col).cast("string")),
        lit(":"),
        "digest",
        lit(">"),
    )


def _parse_page_id(record_id: Column) -> Column:
    return regexp_substr(record_id, lit(r"(?<=^<urn:furrow:page:)-?\d+")).try_cast(
        "long"
    )


def _build_archive_row(members: list[bytes]) -> pa.RecordBatch:
    """Concatenate gzip members, dropping the trailing zero byte that the text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If that byte is
    nonzero, an empty member is appended so that the archive still ends in zero.
    """
    if members[-1][-1]:
        members = [*members, zlib.compress(b"", wbits=_GZIP_WBITS)]
    return pa.record_batch({"archive": [b"".join([*members[:-1], members[-1][:-1]])]})


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            for offset, member in _iter_gzip_members(
                file_name, memoryview(content.as_buffer())
            ):
                records.extend(
                    (file_name, offset, *parts)
                    for parts in _split_records(file_name, member)
                )
                buffered_bytes += len(member)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        list(zip(*records)), schema=_RAW_RECORD_SCHEMA
                    )
                    records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)


def _iter_gzip_members(
    file_name: str, content: memoryview
) -> Iterator[tuple[int, bytes]]:
    position = 0
    while position < len(content):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if position == len(content):
                raise ValueError(
                    f"{file_name} ends inside the gzip member at offset {start}"
                )
            chunk = content[position : position + _READ_BYTES]
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield start, b"".join(parts)


def _split_records(file_name: str, member: bytes) -> Iterator[tuple[str, str, bytes]]:
    """Yield each record's WARC header, HTTP header and payload. Uses Content-Length, so payloads are binary-safe."""
    position = 0
    while position < len(member):
        header_end = member.find(_BLANK_LINE, position)
        length_match = _CONTENT_LENGTH_PATTERN.search(
            member, position, max(header_end, 0)
        )
        start = header_end + len(_BLANK_LINE)
        if (
            not member.startswith(b"WARC/", position)
            or not length_match
            or start + int(length_match[1]) > len(member)
        ):
            raise ValueError(
                f"{file_name} holds something that is not a whole WARC record"
            )
        http_header, _, payload = member[
            start : start + int(length_match[1])
        ].partition(_BLANK_LINE)
        yield member[position:header_end].decode(errors="replace"), http_header.decode(
            "latin-1"
        ), payload
        position = start + int(length_match[1]) + len(_BLANK_LINE)
