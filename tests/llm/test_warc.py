"""Tests for reading and writing WARC files. All pages and the truncated archive are synthetic."""

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from jobtide.llm import queries, warc
from jobtide.sources.tables import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text

SHARED, SMALL = "é" * 500, "x" * 999
FORGED_RECORD_BODY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/", SHARED),
    (3, "http://b.example/\r\nPage-ID: 99", SHARED),
    (2, None, SHARED),
    (None, "http://c.example/", SHARED),
    *[(4, "u", SMALL)] * 2,
    (5, "u" * 2_000_000, SMALL),
    (6, "u", None),
    (7, "", ""),
    (8, "u", FORGED_RECORD_BODY),
    *[(9, "u", generate_text(1, 250_000))] * 2,
]
SAMPLE_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def validate_and_get_payloads(chunks_df):
    """Validate each chunk's cumulative length and digest, and return (record ID, payload) pairs."""
    records = defaultdict(bytes)
    for chunk in chunks_df.orderBy("chunk_no").collect():
        key = chunk.archive, chunk.record_no, chunk.record_id
        records[key] += chunk.data
        assert chunk.bytes_so_far == len(records[key])
        assert chunk.digest_so_far == hashlib.sha1(records[key]).hexdigest()
    return sorted((key[2], payload) for key, payload in records.items())


def reassemble_payloads(chunks_df):
    """Concatenate consecutive chunks into sorted (record ID, payload) pairs."""
    records, buffer = [], []
    for chunk in chunks_df.collect():
        assert chunk.chunk_no == len(buffer)
        buffer.append(chunk.data)
        if chunk.is_last:
            records.append((chunk.record_id, b"".join(buffer)))
            buffer = []
    assert not buffer
    return sorted(records)


def test_oversized_page_is_chunked_before_writing(spark):
    pages = [(1, "u", None), (2, "u", "abc"), (3, "u", "abéfghi")]
    chunks_df = warc.build_page_records(
        create_literal_df(spark, pages, corpus.TABLE_SCHEMAS["pages"]), chunk_bytes=3
    )
    assert sorted(len(chunk.data) for chunk in chunks_df.collect()) == [0, 2, 3, 3, 3]
    assert sorted(
        payload.decode() for _, payload in reassemble_payloads(chunks_df)
    ) == ["", "abc", "abéfghi"]


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3) if html == SHARED and page_id != 3 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    data_dir = corpus.write_corpus(tmp_path, pages=PAGES)
    assert to_multiset(queries.archived_pages(spark, data_dir)) == to_multiset(expected)


def test_rearchiving_chunks_preserves_payloads(spark, tmp_path):
    pages_df = corpus.with_colliding_columns(
        create_literal_df(spark, PAGES, corpus.TABLE_SCHEMAS["pages"])
    )
    records_df = warc.build_page_records(pages_df)
    first_archives_df = warc.write_archives(records_df, str(tmp_path / "first one"))
    chunks_df = warc.read_chunks(first_archives_df, chunk_bytes=100_000)
    second_archives_df = warc.write_archives(
        chunks_df, (tmp_path / "second").as_uri(), archive_bytes=1
    )

    expected = reassemble_payloads(records_df)
    assert (
        validate_and_get_payloads(chunks_df)
        == validate_and_get_payloads(warc.read_chunks(second_archives_df))
        == expected
    )
    assert chunks_df.selectExpr("max(length(data))").first()[0] == 100_000
    assert [row.records for row in second_archives_df.collect()] == [1] * len(PAGES)

    referenced_ids = {
        row[0] for row in chunks_df.select(warc.header("WARC-Refers-To")).collect()
    } - {None}
    assert [dict(expected)[record_id] for record_id in referenced_ids] == [
        SHARED.encode()
    ]
    decompressed = gzip.decompress(Path(first_archives_df.first().archive).read_bytes())
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: "
    ) and decompressed.endswith(b"\r\n\r\n")


def test_reads_external_archives_and_rejects_truncated_ones(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(SAMPLE_WARC * 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(SAMPLE_WARC))
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=2
    )
    assert validate_and_get_payloads(chunks_df) == [("<urn:a>", b"hello")] * 3

    (tmp_path / "c.warc").write_bytes(SAMPLE_WARC[:-6])
    with pytest.raises(PythonException, match="does not end where it should"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()
