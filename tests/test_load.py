"""Tests for loading the archive and merging exports into the posting catalog and observation log."""

import pytest

from jobtide.plans.load import prepare_load
from jobtide.plans.merge import merge_observations, merge_postings
from jobtide.queries import ingest, ingest_sql
from jobtide.schemas import OBSERVATION_KEY, POSTING_KEY
from jobtide.sources.archive import Archive
from jobtide.sources.raw_store import RawStore
from jobtide.sources.tables import Tables
from tests.builders import (
    DE,
    GB_SEGMENT,
    day,
    make_df,
    line,
    seen,
    make_segments,
    values,
)
from tests.compare import assert_same_rows, physical_plan, run_sql


@pytest.fixture
def store(spark, tmp_path):
    return RawStore(spark, str(tmp_path / "store"))


@pytest.fixture
def prepare(spark, store, tmp_path):
    """Return a function that writes lines to the archive and prepares a load."""
    archive = Archive(spark, str(tmp_path / "archive"))
    segments = make_df(spark, "search_segments", make_segments(GB_SEGMENT, DE))

    def make_load(*lines, target_store=store, **options):
        if lines:
            archive.restore(make_df(spark, "archive_lines", lines))
        return prepare_load(archive, target_store, segments, "feed_a", **options)

    return make_load


VERSIONS = [
    line({"id": 1, "title": "later date"}, 2, GB_SEGMENT),
    line({"id": 1, "title": "later segment"}, 1, DE),
    line({"id": 1, "title": "first"}, 1, GB_SEGMENT),
    line({"id": "1", "title": "later line"}, 1, GB_SEGMENT),
    line({"id": 2, "title": "only"}, 2, DE),
]


def test_load_keeps_first_version_and_is_idempotent(store, prepare):
    first_run = prepare(*VERSIONS).run()
    second_run = prepare().run()
    assert values(store.postings(), "job_id", "job_title") == [
        ("1", "first"),
        ("2", "only"),
    ]
    assert values(first_run.audit().drop("search_role")) == [
        (day(1), "de", "loaded", 1, 0, 1, 1, 0),
        (day(1), "gb", "loaded", 2, 1, 1, 1, 1),
        (day(2), "de", "loaded", 1, 1, 0, 1, 0),
        (day(2), "gb", "loaded", 1, 0, 1, 1, 0),
    ]
    assert set(
        values(second_run.audit(), "inserted_postings", "inserted_observations")
    ) == {(0, 0)}
    assert store.observations().count() == 4


def test_daily_incremental_loads_match_full_load(spark, store, prepare, tmp_path):
    full_load = prepare(*VERSIONS).run()
    daily_store = RawStore(spark, str(tmp_path / "daily"))
    audits = [
        values(prepare(target_store=daily_store, dates=[day(day_no)]).run().audit())
        for day_no in (1, 2)
    ]

    assert audits[0] + audits[1] == values(full_load.audit())
    for read_table in (RawStore.postings, RawStore.observations):
        dfs = (
            read_table(raw_store).drop("id", "loaded_at", "observed_at")
            for raw_store in (daily_store, store)
        )
        assert values(next(dfs)) == values(next(dfs))
    assert [job_id for _, job_id in values(daily_store.postings(), "id", "job_id")] == [
        "1",
        "2",
    ]
    assert daily_store.postings().select("id").distinct().count() == 2


@pytest.mark.parametrize(
    ("stop_at_failure", "after_failure", "loaded"),
    [(True, "not_reached", []), (False, "loaded", [("2",), ("3",)])],
)
def test_one_invalid_line_rejects_the_entire_file(
    store, prepare, stop_at_failure, after_failure, loaded
):
    load = prepare(
        line({"id": 1}, 1, GB_SEGMENT),
        line({"id": 1, "salary_min": 2, "salary_max": 1}, 1, GB_SEGMENT),
        line({"id": 2}, 1, DE),
        line({"id": 3}, 2, DE),
        stop_at_failure=stop_at_failure,
    ).run()
    assert values(load.files, "extract_date", "search_country", "status") == [
        (day(1), "de", after_failure),
        (day(1), "gb", "rejected"),
        (day(2), "de", after_failure),
        (day(2), "gb", "missing"),
    ]
    assert (
        values(store.postings(), "job_id")
        == values(store.observations(), "job_id")
        == loaded
    )


def test_loading_a_reextracted_file_is_insert_only(store, prepare):
    prepare(line({"id": 1, "title": "old"}), line({"id": 2})).run()
    prepare(line({"id": 1, "title": "new"}), line({"id": 3})).run()
    titles = values(store.postings(), "job_id", "job_title")
    assert titles == [("1", "old"), ("2", None), ("3", None)]
    assert store.observations().count() == 3


def test_valid_line_with_unexpected_schema_is_loaded(store, prepare):
    prepare(line('{"id":3,"company":"Acme","x":1,"x":2,"title":"kept"}')).run()
    assert values(store.postings(), "job_id", "job_title") == [("3", "kept")]


def test_only_changed_files_are_reread(store, prepare, monkeypatch):
    prepare(*VERSIONS, line("cut off", 3, DE)).run()
    files_read, original_read = [], Archive.read
    monkeypatch.setattr(
        Archive,
        "read",
        lambda *args: files_read.extend(args[1]) or original_read(*args),
    )

    rerun = prepare(line({"id": 9}, 2, DE), skip_unchanged=True).run()
    assert files_read == [(*DE.values(), day(2))]
    status_counts = dict(values(rerun.files.groupBy("status").count()))
    assert status_counts == {"loaded": 1, "unchanged": 3, "rejected": 1, "missing": 1}
    assert values(store.postings(), "job_id") == [("1",), ("2",), ("9",)]


def test_daily_load_prunes_observation_log_partitions(spark, store, prepare):
    prepare(*VERSIONS).run()
    observations = make_df(spark, "job_posting_observations", [seen(3, on=2)])
    plan = physical_plan(store.unknown_observations(observations, "id", [day(2)]))
    assert (
        "PartitionFilters: [isnotnull(extract_date" in plan and "= 2026-01-02)]" in plan
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_backfilled_observation_timestamps_increase_in_file_order(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    observations = ingest.backfill_observation_log(spark, data_dir)
    expected = run_sql(ingest_sql.BACKFILLED_SIGHTINGS, data_dir)
    assert_same_rows(observations.select(expected.column_names).toArrow(), expected)

    backfilled_df = observations.filter("is_new").join(
        Tables(spark, data_dir)["search_segments"], list(DE)
    )
    files = values(
        backfilled_df.select("extract_date", "load_order", "observed_at").distinct()
    )
    timestamps = [observed_at for _, _, observed_at in files]
    assert len({file[:2] for file in files}) == len(files) > 1
    assert timestamps == sorted(set(timestamps))


def test_merge_writes_reported_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = RawStore(spark, str(tmp_path), copy_of=odd_dir)
    merges = [
        ("postings", merge_postings, store.postings, POSTING_KEY),
        ("observations", merge_observations, store.observations, OBSERVATION_KEY),
    ]
    for name, merge, read_table, merge_key in merges:
        exported_df = tables[f"exported_{name}"]
        before_df = read_table()
        outcomes = merge(exported_df, store, str(tmp_path))

        inserted_df = exported_df.join(
            outcomes.filter("outcome = 'inserted'"), "id", "left_semi"
        )
        assert inserted_df.count() > 0
        assert values(read_table().drop("id")) == values(
            before_df.union(inserted_df.distinct()).drop("id")
        )
        assert read_table().select(merge_key).distinct().count() == read_table().count()

        quarantined = spark.read.parquet(f"{tmp_path}/refused_{name}.parquet").groupBy(
            "id", "reason"
        )
        invalid_df = outcomes.filter(
            "outcome in ('missing_value', 'salary_range', 'orphan')"
        )
        assert values(quarantined.count()) == values(
            invalid_df, "id", "outcome", "row_count"
        )

        row_count = read_table().count()
        assert (
            merge(exported_df, store, str(tmp_path))
            .filter("outcome = 'inserted'")
            .isEmpty()
        )
        assert read_table().count() == row_count
