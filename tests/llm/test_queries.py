"""Tests for the built-in corpus queries against reference SQL and on empty tables."""

import duckdb
import pytest

from jobtide.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import write_corpus


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["url_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql_on_sample_pages(
    spark, sample_dir, query, statement
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.languages,
        queries.url_verdicts,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.packed_pieces,
        queries.repeats_removed,
        queries.document_shards,
        queries.duplicate_classes,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
