"""Streaming and incremental jobs must match batch results despite failures and late data."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobtide.operators.demand import build_skill_lists
from jobtide.operators.groups import fingerprint
from jobtide.operators.tagging import tag_postings
from jobtide.plans.incremental import LatestPostings, SkillFacts
from jobtide.queries import updates_sql
from jobtide.queries.workspace import copy_raw_store
from jobtide.sources.stored import BatchLog, UpsertTable
from jobtide.sources.tables import Tables, create_literal_df
from jobtide.streaming.demand import SNAPSHOT_EVERY, RoleDemandStream, SkillDemandStream
from jobtide.streaming.freshness import FreshnessGapStream
from jobtide.streaming.ingest import CatalogStream, ObservationStream
from jobtide.streaming.lifetimes import LifetimeStream
from tests.builders import (
    GB_SEGMENT,
    at,
    day,
    make_df,
    make_posting,
    seen,
    skill,
    values,
)
from tests.compare import assert_same_rows, run_sql

HASH_ORDER = "hash(id)"


def run_batches_with_failure(job, df, order_by: str, landing_dir, monkeypatch) -> None:
    """Run three micro-batches, failing the second between write and commit, then retrying it."""
    original_apply = type(job).apply

    def apply_and_crash(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    batched_df = df.withColumn("third", F.expr(f"ntile(3) over (order by {order_by})"))
    for batch_number in (1, 2, 3):
        batched_df.filter(F.col("third") == batch_number).write.parquet(
            f"{landing_dir}/{batch_number}"
        )
        if batch_number == 2:
            with monkeypatch.context() as patch:
                patch.setattr(type(job), "apply", apply_and_crash)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    job.start(str(landing_dir)).awaitTermination()
        job.start(str(landing_dir)).awaitTermination()


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def check_stream(spark, tables, tmp_path, monkeypatch):
    def check(
        stream_cls,
        stream_args: list,
        table_name: str,
        order_by: str,
        reference_sql: str,
    ) -> int:
        job = stream_cls(spark, str(tmp_path / "job"), *stream_args)
        run_batches_with_failure(
            job, tables[table_name], order_by, tmp_path / "landing", monkeypatch
        )
        expected = run_sql(reference_sql, tables.folder)
        assert_same_rows(job.read().select(expected.column_names).toArrow(), expected)
        return expected.num_rows

    return check


def test_catalog_stream_inserts_and_quarantines_exactly_once(
    spark, tables, check_stream, tmp_path
):
    store = copy_raw_store(tables)
    reference_sql = updates_sql.STREAM_POSTING_CATALOG
    inserted_count = check_stream(
        CatalogStream, [store, "feed_a"], "archive_lines", "line_id", reference_sql
    )
    assert store.postings().count() == tables.postings.count() + inserted_count
    reasons = values(spark.read.parquet(f"{tmp_path}/job/quarantine"), "reason")
    assert reasons == [
        ("bad_created",),
        ("malformed",),
        ("malformed",),
        ("missing_id",),
    ]


def test_observation_stream_inserts_exactly_once(tables, check_stream):
    store = copy_raw_store(tables)
    reference_sql = updates_sql.STREAM_OBSERVATION_LOG
    inserted_count = check_stream(
        ObservationStream, [store, "feed_a"], "archive_lines", "line_id", reference_sql
    )
    assert store.observations().count() == tables.observations.count() + inserted_count


def test_role_demand_handles_out_of_order_input(tables, check_stream):
    groups_df = fingerprint(tables.postings)
    reference_sql = updates_sql.STREAM_ROLE_DEMAND
    check_stream(
        RoleDemandStream,
        [groups_df],
        "job_posting_observations",
        HASH_ORDER,
        reference_sql,
    )


def test_skill_demand_handles_out_of_order_input(tables, check_stream):
    reference_sql = updates_sql.STREAM_SKILL_DEMAND
    check_stream(
        SkillDemandStream,
        [tables.dictionary],
        "job_postings",
        HASH_ORDER,
        reference_sql,
    )


def test_skill_demand_history_reads_are_bounded_by_snapshot_interval(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("jobtide.streaming.demand.SNAPSHOT_EVERY", 2)
    read_counts, original_read = [], BatchLog.read
    monkeypatch.setattr(
        BatchLog,
        "read",
        lambda *args: read_counts.append(len(args[1])) or original_read(*args),
    )

    dictionary_df = make_df(spark, "skill_dictionary", [skill("sql")])
    job = SkillDemandStream(spark, str(tmp_path), dictionary_df)
    for batch_id, day_num in enumerate([5, 6, 4, 7, 4, 3]):
        job.apply(
            make_df(
                spark,
                "job_postings",
                [make_posting(batch_id, day_num, description="SQL")],
            ),
            batch_id,
        )
    assert max(read_counts) == 2
    assert values(job.read(), "extract_date", "new_postings", "new_opportunities") == [
        (day(day_num), 2 if day_num == 4 else 1, int(day_num == 3))
        for day_num in range(3, 8)
    ]


def test_skill_demand_reads_bounded_state_over_twenty_batches(
    spark, tmp_path, monkeypatch
):
    read_counts, original_read = [], BatchLog.read

    def counting_read(log, batch_ids):
        read_counts[-1] += len(batch_ids)
        return original_read(log, batch_ids)

    monkeypatch.setattr(BatchLog, "read", counting_read)
    job = SkillDemandStream(
        spark, str(tmp_path), make_df(spark, "skill_dictionary", [skill("sql")])
    )
    for batch_id in range(20):
        read_counts.append(0)
        earlier_posting = make_posting(batch_id, 20 - batch_id, description="SQL")
        job.apply(make_df(spark, "job_postings", [earlier_posting]), batch_id)

    assert read_counts[1 + SNAPSHOT_EVERY :] == read_counts[1:-SNAPSHOT_EVERY] != []
    assert values(job.read(), "extract_date", "new_postings", "new_opportunities") == [
        (day(day_num), 1, int(day_num == 1)) for day_num in range(1, 21)
    ]


def test_lifetimes_handle_out_of_order_input_without_changing_session_conf(
    spark, check_stream
):
    original_conf = spark.conf.getAll
    reference_sql = updates_sql.STREAM_POSTING_LIFETIMES
    check_stream(
        LifetimeStream, [2], "job_posting_observations", HASH_ORDER, reference_sql
    )
    assert spark.conf.getAll == original_conf


def test_freshness_gaps_are_detected_within_and_across_batches(check_stream):
    reference_sql = updates_sql.STREAM_FRESHNESS_GAPS
    check_stream(
        FreshnessGapStream, [], "job_posting_observations", "observed_at", reference_sql
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    groups_df = fingerprint(
        make_df(spark, "job_postings", [make_posting(1), make_posting(2)])
    )
    job = RoleDemandStream(spark, str(tmp_path / "job"), groups_df)
    for job_id, age_days in ((1, 0), (2, 400)):
        batch_dir = tmp_path / "landing" / str(job_id)
        make_df(spark, "job_posting_observations", [seen(job_id)]).write.parquet(
            str(batch_dir)
        )
        for file in batch_dir.iterdir():
            os.utime(file, (0, time.time() - age_days * 86_400))
        job.start(str(batch_dir.parent)).awaitTermination()
    assert values(job.read(), "observed_posting_count", "estimated_inflation") == [
        (2, 1)
    ]


def test_skill_facts_overwrite_only_affected_date_partitions(spark, tmp_path):
    postings_df = make_df(
        spark, "job_postings", [make_posting(n, description="sql") for n in (1, 2)]
    )
    dictionary_df = make_df(spark, "skill_dictionary", [skill("sql")])
    skill_lists = build_skill_lists(
        tag_postings(fingerprint(postings_df), dictionary_df), dictionary_df
    )
    facts = SkillFacts(spark, str(tmp_path))

    def apply_batch(batch_id: int, *rows: dict) -> set:
        facts.apply(
            batch_id, make_df(spark, "job_posting_observations", rows), skill_lists
        )
        return set(
            tmp_path.glob("skill_demand_daily.parquet/extract_date=2026-01-02/*")
        )

    original_files = apply_batch(1, seen(1, 1), seen(1, 2))
    for _ in range(2):
        assert apply_batch(2, seen(2, 1), seen(1, 1)) == original_files != set()
        assert values(facts.read(), "extract_date", *facts.read().columns[-3:]) == [
            (day(1), 2, 1, 2),
            (day(2), 1, 1, 1),
        ]


def test_late_and_replayed_batches_do_not_overwrite_newer_observations(spark, tmp_path):
    catalog_df = make_df(spark, "job_postings", [make_posting(1), make_posting(2)])
    batches = {
        1: [seen(1, 5), seen(2, 5), seen("uncatalogued", 5)],
        2: [seen(1, 3, GB_SEGMENT, observed_at=at(9)), seen(1, 5, GB_SEGMENT)],
    }
    latest_postings = LatestPostings(spark, str(tmp_path))
    for batch_id in (1, 2, 2, 1):
        latest_postings.apply(
            batch_id,
            make_df(spark, "job_posting_observations", batches[batch_id]),
            catalog_df,
        )
    assert values(latest_postings.read().drop("source", "search_role")) == [
        ("1", "de", day(3), day(5), 2, 1, 2),
        ("2", "de", day(5), day(5), 1, 1, 1),
    ]


def test_batch_log_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "n int")
    for batch_id in (9, 10):
        log.write(batch_id, create_literal_df(spark, [(batch_id,)], "n int"))
    (tmp_path / "batch=11" / "_temporary").mkdir(parents=True)
    assert values(log.newest()) == [(10,)]
    assert values(log.newest(before=10)) == [(9,)]


def test_snapshots_limit_versions_merged_on_read(spark, tmp_path):
    schema = "name string, n int"
    table = UpsertTable(
        BatchLog(spark, str(tmp_path), schema), ["name"], snapshot_every=3
    )
    for version, name in enumerate("abacb"):
        table.upsert(
            table.next_version(), create_literal_df(spark, [(name, version)], schema)
        )
    assert values(table.read()) == [("a", 2), ("b", 4), ("c", 3)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
