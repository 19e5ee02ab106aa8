"""Read and write web archives (WARC 1.1) as a table of chunks, so no record has to fit in memory.

Each chunk row has its record's `record_id`, `warc_head` and `http_head`, a zero-based `chunk_no`,
`is_last`, and part of the payload in `data`. Tasks stream the files through Arrow file systems, so
a folder must be a local path or a `file`, `hdfs`, `s3` or `gs` URI accessible to every task.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.llm.frames import utf8_bytes
from jobtide.operators.batches import Batches, map_batches, map_records
from jobtide.operators.scale import lookup_join

CHUNK_BYTES = 1024 * 1024
ARCHIVE_BYTES = 128 * 1024 * 1024
MAX_HEAD_BYTES = 1024 * 1024

_CHUNK_SCHEMA = (
    "archive string, record_no long, record_id string, warc_head string, http_head binary,"
    " chunk_no long, is_last boolean, bytes_so_far long, digest_so_far string, data binary"
)
_BATCH_BYTES = 4 * 1024 * 1024
_MAX_READ_TASKS = 100_000
_MAX_URL_CHARS = MAX_HEAD_BYTES // 8
_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, in chunks of up to `chunk_bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the `response` and the others become `revisit` records without a payload. Rows that tie for the
    largest id are all responses, and a null id sorts lowest. Null html is an empty payload. A URL
    that is null or too long for a header becomes `about:blank`, and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payloads = pages.select("page_id", "url", utf8_bytes("html").alias("data"))
    hashed = payloads.withColumn("digest", F.sha1("data"))
    duplicate_payloads = (
        hashed.where(F.length("data") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    joined = lookup_join(hashed, duplicate_payloads, ["digest"], spread_by=["page_id"])

    is_revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("response_id")
    )
    data = F.when(is_revisit, b"").otherwise(F.col("data"))
    http_head = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("data"),
        },
    )
    url = F.when(F.length("url") <= _MAX_URL_CHARS, F.col("url")).otherwise(
        "about:blank"
    )
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_head = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(
                is_revisit,
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
            "WARC-Refers-To": F.when(is_revisit, _record_id("response_id")),
            "Page-ID": F.col("page_id"),
            "Refers-To-Page-ID": F.when(is_revisit, F.col("response_id")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_head).cast("long") + F.length(data),
        },
    )
    records = joined.select(
        _record_id("page_id").alias("record_id"),
        warc_head.alias("warc_head"),
        http_head.cast("binary").alias("http_head"),
        data.alias("data"),
    )
    return _split_into_chunks(records, chunk_bytes)


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write chunks into `.warc.gz` files of about `archive_bytes`, one gzip member per record.

    A record's chunks must be consecutive within a partition, as produced by `build_page_records`
    and `read_chunks`. Returns the `archive` and `records` of each file, and saves them in the
    folder as the `manifest` table. Each task attempt writes its own files and only committed
    attempts are listed, so the manifest stays correct even if executors are lost.
    """

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            archive = f"{folder}/{uuid4().hex}.warc.gz"
            file_system, path = _resolve_filesystem(archive)
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(
                path, None, io.DEFAULT_BUFFER_SIZE
            ) as sink:
                record_count = _write_records(
                    chain([first_row], rows), sink, archive_bytes
                )
            yield archive, record_count

    projected = chunks.select("warc_head", "http_head", "chunk_no", "is_last", "data")
    manifest = map_records(projected, write_partition, "archive string, records long")
    manifest.write.parquet(f"{folder}/manifest")
    return chunks.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/manifest"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `archive` path of each plain or gzipped WARC file in a folder without a manifest."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select(F.col("path").alias("archive"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream every listed `archive` into chunks of at most `chunk_bytes` of payload.

    Each chunk also has its `archive`, its `record_no` within that archive, and the payload's
    running length and hexadecimal SHA-1 in `bytes_so_far` and `digest_so_far`, so the last chunk
    describes the full payload. An empty payload is one empty chunk. A corrupt archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for chunk in _iter_archive_chunks(archive, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += sum(
                    len(value) for value in chunk if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)

    num_partitions = min(max(archives.count(), 1), _MAX_READ_TASKS)
    return map_batches(
        archives.select("archive").repartition(num_partitions),
        read_partition,
        _CHUNK_SCHEMA,
    )


def header(name: str, header_column: str = "warc_head") -> Column:
    """Extract a header value from a chunk's `warc_head` or `http_head`, or null if it has none."""
    value = F.regexp_extract(
        F.col(header_column).cast("string"), _field_pattern(name), 1
    )
    return F.nullif(value, F.lit(""))


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split `data` into chunk rows, so no Python worker receives an oversized payload at once."""
    last_chunk_no = F.greatest(F.ceil(F.length("data") / chunk_bytes) - 1, F.lit(0))
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        *("record_id", "warc_head", "http_head", "chunk_no"),
        (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        F.substring("data", start, chunk_bytes).alias("data"),
    )


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _format_headers(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id from its own columns."""
    hex_digest = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(path)


def _write_records(
    chunks: Iterator[tuple], sink: pa.NativeFile, archive_bytes: int
) -> int:
    """Write gzipped records until the file is full or the input ends, and return their count."""
    record_count = expected_chunk_no = 0
    for warc_head, http_head, chunk_no, is_last, data in chunks:
        if chunk_no != expected_chunk_no:
            raise ValueError(
                f"expected chunk {expected_chunk_no} of a record, but got chunk {chunk_no}"
            )
        if chunk_no == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            sink.write(compressor.compress(warc_head.encode() + http_head))
        sink.write(compressor.compress(data))
        expected_chunk_no += 1
        if is_last:
            sink.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count = record_count + 1
            expected_chunk_no = 0
            if sink.tell() >= archive_bytes:
                break
    if expected_chunk_no:
        raise ValueError("the last chunk of a record is missing")
    return record_count


def _iter_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[tuple]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, None) as source:
        stream = (
            gzip.open(source) if path.endswith(".gz") else io.BufferedReader(source)
        )
        for record_no in count():
            warc_head = _read_headers(stream, MAX_HEAD_BYTES).decode(errors="replace")
            if not warc_head:
                return
            length = _get_header_value("Content-Length", warc_head)
            if not warc_head.startswith("WARC/") or not length.isdecimal():
                raise ValueError(f"record {record_no} of {archive} has no valid header")
            is_http = _get_header_value("Content-Type", warc_head).startswith(
                "application/http"
            )
            http_head = (
                _read_headers(stream, min(int(length), MAX_HEAD_BYTES))
                if is_http
                else b""
            )

            record = (
                archive,
                record_no,
                _get_header_value("WARC-Record-ID", warc_head),
                warc_head,
                http_head,
            )
            for chunk in _iter_payload_chunks(
                stream, int(length) - len(http_head), chunk_bytes
            ):
                yield *record, *chunk
            if stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(
                    f"record {record_no} of {archive} does not end where it should"
                )


def _iter_payload_chunks(
    stream: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[tuple]:
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        data = stream.read(min(chunk_bytes, length - bytes_read))
        digest.update(data)
        bytes_read += len(data)
        yield chunk_no, bytes_read == length, bytes_read, digest.hexdigest(), data
        if bytes_read == length or not data:
            return


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first blank line, limited to `max_bytes`."""
    headers = bytearray()
    while line := stream.readline(max_bytes - len(headers)):
        headers += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(headers)


def _get_header_value(name: str, headers: str) -> str:
    match = re.search(_field_pattern(name), headers)
    return match[1].strip() if match else ""
