"""Tests for small-file compaction of the raw tables."""

import shutil
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from jobtide import cli
from jobtide.plans.compaction import compact, compact_store
from jobtide.plans.merge import merge_observations, merge_postings
from jobtide.queries.models import role_demand_daily
from jobtide.sources import files
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE, RawStore
from jobtide.sources.tables import Tables
from tests.builders import day, make_df, make_posting, seen, values


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path / "raw store 100%"))


def append_file(tables: Tables, *postings: dict) -> None:
    df = make_df(tables.spark, CATALOG_TABLE, postings).coalesce(1)
    df.write.mode("append").parquet(tables.path(CATALOG_TABLE))


def test_loads_and_models_work_after_compaction(spark, tables, tmp_path):
    store = RawStore(spark, tables.folder)
    quarantine_dir = str(tmp_path / "quarantine")
    append_file(tables, make_posting(1, pay=("1.50", None)))
    append_file(tables, make_posting(2), make_posting(3, on=2))
    append_file(tables, make_posting(4, on=3))
    for observation in (seen(1), seen(2), seen(3, on=2)):
        store.append_observations(make_df(spark, LOG_TABLE, [observation]))
    rows_before = {name: values(tables[name]) for name in (CATALOG_TABLE, LOG_TABLE)}

    assert values(compact_store(tables)) == [
        *[(LOG_TABLE, day(1), 2, 1), (LOG_TABLE, day(2), 1, 1)],
        *[
            (CATALOG_TABLE, day(1), 2, 1),
            (CATALOG_TABLE, day(2), 1, 1),
            (CATALOG_TABLE, day(3), 1, 1),
        ],
    ]
    assert {name: values(tables[name]) for name in rows_before} == rows_before
    assert len(tables.appended(CATALOG_TABLE).manifest().superseded) == 2

    stored_paths = set(Path(tables.folder).rglob("*"))
    assert cli.run(spark, **cli.parse(["compact", "--data", tables.folder])) == 0
    assert set(Path(tables.folder).rglob("*")) == stored_paths

    merge_postings(
        make_df(spark, CATALOG_TABLE, [make_posting(1), make_posting(5)]),
        store,
        quarantine_dir,
    )
    merge_observations(
        make_df(spark, LOG_TABLE, [seen(1), seen(5)]), store, quarantine_dir
    )
    assert values(store.postings(), "job_id") == [(job_id,) for job_id in "12345"]
    demand = role_demand_daily(spark, tables.folder)
    assert values(demand, "extract_date", "observed_posting_count") == [
        (day(1), 3),
        (day(2), 1),
    ]


def test_interrupted_compaction_and_expiring_superseded_files_lose_no_rows(
    spark, tables, tmp_path, monkeypatch
):
    catalog = tables.appended(CATALOG_TABLE)
    write_text = files.write_text

    def fail_after_partial_write(spark, path, text):
        write_text(spark, path, text[: len(text) // 2])
        raise OSError("stopped")

    append_file(tables, make_posting(1))
    append_file(tables, make_posting(2))
    compact(catalog)
    append_file(tables, make_posting(3))
    expected = values(tables[CATALOG_TABLE])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_text", fail_after_partial_write)
        compact(catalog)
    assert values(tables[CATALOG_TABLE]) == expected and len(expected) == 3

    assert values(compact(catalog)) == [(day(1), 2, 1)]
    ignore_superseded = shutil.ignore_patterns(
        *(Path(file).name for file in catalog.manifest().superseded)
    )
    copy_dir = shutil.copytree(
        tables.folder, tmp_path / "copy", ignore=ignore_superseded
    )
    assert len(list(copy_dir.rglob("part-*.parquet"))) == 1
    assert values(Tables(spark, str(copy_dir))[CATALOG_TABLE]) == expected


def test_large_date_partition_is_split_into_files_near_target_size(tables):
    rng, target_bytes = Random(1), 80_000
    for job_id in range(14):
        append_file(tables, make_posting(job_id, description=rng.randbytes(4000).hex()))
    expected = values(tables[CATALOG_TABLE])
    catalog = tables.appended(CATALOG_TABLE)
    compact(catalog, target_bytes)

    file_sizes = dict(
        catalog.select("_metadata.file_path", "_metadata.file_size").collect()
    ).values()
    is_small_counts = Counter(4 * size < target_bytes for size in file_sizes)
    assert (
        is_small_counts[True] <= 1 < is_small_counts[False]
        and max(file_sizes) < 1.25 * target_bytes
    )
    assert values(tables[CATALOG_TABLE]) == expected
