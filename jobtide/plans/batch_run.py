"""The recurring end-to-end batch pipeline, from search responses to tested models."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jobtide.operators import checks
from jobtide.operators.rules import quality_report
from jobtide.operators.scale import union_with_label
from jobtide.plans.extract import archive_pages
from jobtide.plans.load import prepare_load
from jobtide.plans.models import build_models
from jobtide.plans.parallel import run_concurrently
from jobtide.sources.archive import Archive
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE, RawStore
from jobtide.sources.stored import replace_table
from jobtide.sources.tables import Tables

_LOAD_TIME_COLUMNS = {CATALOG_TABLE: "loaded_at", LOG_TABLE: "observed_at"}


def check_raw_freshness(
    raw_tables: Mapping[str, DataFrame] | Tables,
    check_times: Sequence[dt.datetime],
    warn_hours: float = checks.WARN_HOURS,
    error_hours: float = checks.ERROR_HOURS,
) -> DataFrame:
    """Check the freshness of the catalog and the observation log at each check time."""
    results = {
        name: checks.freshness(
            raw_tables[name], column, check_times, warn_hours, error_hours
        )
        for name, column in _LOAD_TIME_COLUMNS.items()
    }
    return union_with_label("table_name", results)


def run_batch(
    pages: DataFrame,
    archive: Archive,
    store: RawStore,
    config_tables: Tables,
    source: str,
    output_path: str,
    dates: Sequence[dt.date] | None = None,
) -> dict[str, DataFrame]:
    """Archive the pages, load the given dates or the whole archive, rebuild and test the models.

    Failed runs, rejected files, stale tables and failed tests are reported in
    `<output_path>/reports` and do not fail the batch. Models are written to `<output_path>/models`.
    Every stage either overwrites its output or appends only missing data, so an interrupted batch
    is safe to rerun. Archive files that have not changed since a completed load are skipped.

    Returns the raw tables, the models and the four reports, keyed by name.
    """
    reports_path = f"{output_path}/reports"
    extract_runs = archive_pages(pages, archive, reports_path)
    segments = config_tables["search_segments"]
    load = prepare_load(
        archive, store, segments, source, dates, skip_unchanged=True
    ).run()

    inputs = {
        CATALOG_TABLE: store.postings(),
        LOG_TABLE: store.observations(),
        "skill_dictionary": config_tables["skill_dictionary"],
    }
    now = dt.datetime.now(dt.timezone.utc)
    load_counts, freshness, relations = run_concurrently(
        store.spark,
        [
            lambda: replace_table(load.audit(), reports_path, "load_counts"),
            lambda: replace_table(
                check_raw_freshness(inputs, [now]), reports_path, "freshness"
            ),
            lambda: build_models(inputs, f"{output_path}/models"),
        ],
    )
    test_results = quality_report(config_tables["quality_rules"], relations)
    return relations | {
        "extract_runs": extract_runs,
        "load_counts": load_counts,
        "freshness": freshness,
        "quality_report": replace_table(test_results, reports_path, "quality_report"),
    }
