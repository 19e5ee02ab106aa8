"""Tests for writing search responses to the archive and reading them back."""

import json

import pytest

from jobtide.plans.extract import archive_pages
from jobtide.plans.load import scan_files
from jobtide.queries import ingest, ingest_sql
from jobtide.sources.archive import Archive, ArchiveFile, number_lines
from tests.builders import (
    DE,
    GB_SEGMENT,
    at,
    day,
    make_df,
    line,
    page,
    make_segments,
    values,
)
from tests.compare import run_sql


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def extract(spark, archive, tmp_path):
    return lambda *pages: archive_pages(
        make_df(spark, "search_pages", pages), archive, str(tmp_path)
    )


@pytest.fixture
def tiny_parts_and_splits(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "20",
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.files.openCostInBytes": "0",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def read_archived_lines(archive: Archive) -> list[tuple]:
    return values(
        number_lines(archive.read()), "search_country", "line_no", "line_text"
    )


def test_preserves_line_order_across_part_files_and_splits(
    spark, archive, tiny_parts_and_splits
):
    payloads = [json.dumps({"id": n * 37 % 300}) for n in range(300)]
    archive.restore(
        make_df(spark, "archive_lines", list(map(line, payloads))).repartition(5)
    )
    assert len(archive.read().inputFiles()) > 10
    assert read_archived_lines(archive) == [
        ("de", n, text) for n, text in enumerate(payloads, 1)
    ]


def test_number_lines_reads_archive_files_directly(spark, archive):
    archive.restore(make_df(spark, "archive_lines", [line("{}")]))
    assert set(archive.read().inputFiles()) <= set(
        number_lines(archive.read()).inputFiles()
    )


def test_preserves_line_order_with_constant_partition_columns(spark, archive):
    lines_df = spark.range(50).selectExpr(
        "-id as line_id",
        "string(id) as line_text",
        "'de' as search_country",
        "'role' as search_role",
        "date '2026-01-01' as extract_date",
    )
    archive.restore(lines_df)
    assert [int(text) for _, _, text in read_archived_lines(archive)] == list(
        range(49, -1, -1)
    )


def test_edge_case_partition_values_round_trip(spark, archive):
    codes = ["01", "DE", "gb ", "a/b=c%20", "{x}[*]", ""]
    lines = [
        line("{}", segment={"search_country": code, "search_role": code})
        for code in codes
    ]
    archive.restore(make_df(spark, "archive_lines", lines))
    assert archive.files() == {ArchiveFile(code, code, day(1)) for code in codes}
    assert values(archive.read(), *DE) == sorted(zip(codes, codes))


def test_reads_only_requested_partitions(spark, archive):
    archive.restore(
        make_df(spark, "archive_lines", [line("{}", day_num) for day_num in (1, 2, 3)])
    )
    requested = [
        ArchiveFile(*DE.values(), day(2)),
        ArchiveFile(*GB_SEGMENT.values(), day(2)),
    ]
    (input_file,) = archive.read(requested).inputFiles()
    assert "/country=de/search_role=data_engineer/date=2026-01-02/" in input_file


def test_reads_externally_written_files_even_when_empty(spark, archive, tmp_path):
    for day_num, content in ((1, '{"id": 5}\r\n\n{"id": 6}'), (2, "")):
        partition_dir = (
            tmp_path
            / f"archive/country=de/search_role=data_engineer/date={day(day_num)}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "jobs.jsonl").write_text(content)
    segments_df = make_df(spark, "search_segments", make_segments(DE))
    assert values(scan_files(archive, segments_df, map(day, (1, 2, 3))).drop(*DE)) == [
        (day(1), "ok", 2, "5", "6"),
        (day(2), "ok", 0, None, None),
        (day(3), "missing", None, None, None),
    ]


def test_each_result_becomes_one_equivalent_json_line(archive, extract):
    objects = [{"id": 1, "title": "Köln\n🙂", "unknown": {"pay": 1.25}}] * 2
    non_objects = [None, 17, "17", "two\nlines", [{"id": 2}]]
    double_encoded = ['{"id": 3}']
    extract(
        page(10, {"results": non_objects}),
        page(11, {"results": double_encoded}),
        page(1, {"results": "none"}),
        page(2, {"results": objects}),
    )
    lines = [text for _, _, text in read_archived_lines(archive)]
    assert list(map(json.loads, lines)) == objects + non_objects + double_encoded
    assert "Köln" in lines[0] and "🙂" in lines[0]


def test_unescapes_only_non_ascii_characters(archive, extract):
    # Synthetic payload with a lone surrogate, a control character and a literal backslash.
    title = json.dumps(chr(0xD83D) + "\x01\\" + "u00f6")
    payload = f'{{"pay": 1e999,\n"a": 1, "a": {json.dumps("🚀")}, "title": {title}}}'
    extract(page(1, f'{{"results": [7], "note": "results", "results": [ {payload} ]}}'))
    assert read_archived_lines(archive) == [
        ("de", 1, f'{{"pay": 1e999, "a": 1, "a": "🚀", "title": {title}}}')
    ]


def test_page_is_valid_iff_body_is_json_object(extract):
    runs_df = extract(
        page(1, '{"count":3,"results":[{"id":1}]}],"x":[1', on=1),
        page(1, '{"count":3,"results":[1,{"id":2}],"a":1,"a":2}', on=2),
    )
    assert values(
        runs_df, "extract_date", "run_failed", "run_jobs", "reported_count"
    ) == [
        (day(1), True, 0, None),
        (day(2), False, 2, 3),
    ]


def test_preserves_numeric_precision_and_lines_with_duplicate_keys(archive, extract):
    payloads = [
        '{"id":1,"pay":0.00499999999999999999}',
        '{"id":2,"title":"{x}","title":"y"}',
    ]
    extract(
        *(
            page(n, f'{{"results": [{payload}]}}')
            for n, payload in enumerate(payloads, 1)
        )
    )
    assert [text for _, _, text in read_archived_lines(archive)] == payloads


def test_latest_successful_run_overwrites_only_its_partition(archive, extract):
    extract(
        page(1, {"results": [{"id": 1}]}),
        page(1, {"results": [{"id": 2}]}, segment=GB_SEGMENT),
    )
    runs_df = extract(
        page(1, {"results": [{"id": 3}]}, run_started_at=at(1, 7)),
        page(1, {"results": [{"id": 4}]}, run_started_at=at(1, 8)),
        page(1, {"results": [{"id": 5}]}, run_started_at=at(1, 9)),
        page(2, {"results": []}, run_started_at=at(1, 9), http_status=429),
        page(1, "[]", segment=GB_SEGMENT),
    )
    assert read_archived_lines(archive) == [
        ("de", 1, '{"id": 4}'),
        ("gb", 1, '{"id": 2}'),
    ]
    assert (
        runs_df.filter("run_failed").count(),
        runs_df.filter("archived").count(),
    ) == (2, 1)


def test_empty_run_clears_its_partition(archive, extract):
    extract(page(1, {"results": [{"id": 1}, {"id": 2}]}))
    extract(page(1, {"count": 0}), page(2, {"results": []}))
    assert read_archived_lines(archive) == [("de", 1, "")]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_archived_payloads_match_responses(spark, request, tables):
    def normalize_rows(arrow_table) -> list[tuple]:
        rows = (tuple(row.values()) for row in arrow_table.to_pylist())
        return sorted((*row[:-1], json.loads(row[-1])) for row in rows)

    data_dir = request.getfixturevalue(tables)
    expected = normalize_rows(run_sql(ingest_sql.EXTRACTED_LINES, data_dir))
    assert (
        expected
        and normalize_rows(ingest.extract_to_archive(spark, data_dir).toArrow())
        == expected
    )
