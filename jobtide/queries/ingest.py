"""Ingestion queries: extract search responses, then archive, load and merge postings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import is_blank
from jobtide.operators import pages, payloads, profiles
from jobtide.plans.dictionary import load_dictionary
from jobtide.plans.extract import archive_pages, summarize_file_changes
from jobtide.plans.load import (
    Load,
    load_days,
    prepare_load,
    quarantine_bad_lines,
    scan_files,
)
from jobtide.plans.merge import merge_observations, merge_postings
from jobtide.plans.setup import import_dumps
from jobtide.queries.workspace import ARCHIVED_SOURCE, restore_archive, copy_raw_store
from jobtide.schemas import ARCHIVE_FILE_KEY
from jobtide.sources.archive import Archive, number_lines
from jobtide.sources.dictionary import write_dictionary_csv
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE, RawStore
from jobtide.sources.scratch import new_scratch_path
from jobtide.sources.tables import Tables


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts per page and extract run, the API's match count and a run failure flag."""
    return pages.extract_summary(Tables(spark, data_dir).spread("search_pages"))


def extract_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search responses to an empty archive and read its lines back in order."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive_pages(
        Tables(spark, data_dir)["search_pages"],
        archive,
        new_scratch_path(spark, "reports"),
    )
    lines = number_lines(archive.read()).filter(~is_blank(F.col("line_text")))
    payload = F.from_json("line_text", "id string, title string")
    return lines.select(
        *ARCHIVE_FILE_KEY,
        "line_no",
        payload["id"].alias("job_id"),
        payload["title"].alias("job_title"),
        F.col("line_text").alias("payload"),
    )


def archive_reextract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search responses to the existing archive and summarize the changes per file."""
    tables = Tables(spark, data_dir)
    archive = restore_archive(tables)
    runs = archive_pages(
        tables["search_pages"], archive, new_scratch_path(spark, "reports")
    )
    return summarize_file_changes(tables["archive_lines"], archive.read(), runs)


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2026, 2, 2),
    last_day: dt.date = dt.date(2026, 2, 4),
) -> DataFrame:
    """Scan configured segments over a date range, distinguishing missing, malformed and empty files."""
    tables = Tables(spark, data_dir)
    days = [
        first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    return scan_files(restore_archive(tables), tables["search_segments"], days)


def map_payloads(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Parse each valid archive line into a typed posting row."""
    tables = Tables(spark, data_dir)
    postings = payloads.map_lines(tables.spread("archive_lines"), source)
    return postings.select("line_id", *payloads.MAPPED_COLUMNS, "raw_json")


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archive lines that would fail the load and return their rejection reasons."""
    lines = Tables(spark, data_dir).spread("archive_lines")
    quarantined_lines = quarantine_bad_lines(
        lines, new_scratch_path(spark, "quarantine")
    )
    return quarantined_lines.select("line_id", *ARCHIVE_FILE_KEY, "reason")


def daily_load(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Load each archived date, stopping at its first failed file, and return a per-file audit."""
    tables = Tables(spark, data_dir)
    archive = restore_archive(tables)
    store = copy_raw_store(tables)
    days = {file.extract_date for file in archive.files()}
    return load_days(archive, store, tables["search_segments"], source, days)


def backfill_posting_catalog(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Backfill the catalog from the full archive, keeping the first version of each posting."""
    load = _prepare_backfill(Tables(spark, data_dir), source)
    load.store_postings()
    is_new = load.stamped("loaded_at").alias("is_new")
    return load.store.postings().select(*payloads.MAPPED_COLUMNS, is_new)


def backfill_observation_log(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Backfill the log from the full archive, with one row per posting, segment and date."""
    load = _prepare_backfill(Tables(spark, data_dir), source)
    load.store_observations()
    return (
        load.store.observations()
        .drop("id")
        .withColumn("is_new", load.stamped("observed_at"))
    )


def load_restart(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Interrupt a load after writing postings, rerun it twice and return the stored row counts."""
    tables = Tables(spark, data_dir)
    archive = restore_archive(tables)
    store = copy_raw_store(tables)
    segments = tables["search_segments"]
    prepare_load(archive, store, segments, source).store_postings()
    prepare_load(archive, store, segments, source).run()
    prepare_load(archive, store, segments, source).run()
    return profiles.count_stored_per_run(store.postings(), store.observations())


def merge_exported_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the unvalidated postings export into the catalog and return the outcome per ID."""
    tables = Tables(spark, data_dir)
    quarantine_dir = new_scratch_path(spark, "quarantine")
    return merge_postings(
        tables["exported_postings"], copy_raw_store(tables), quarantine_dir
    )


def merge_exported_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both unvalidated exports, postings first, and return the outcome per observation ID."""
    tables = Tables(spark, data_dir)
    quarantine_dir = new_scratch_path(spark, "quarantine")
    store = copy_raw_store(tables)
    merge_postings(tables["exported_postings"], store, quarantine_dir)
    return merge_observations(tables["exported_observations"], store, quarantine_dir)


def raw_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalog and log from four unvalidated dumps and count outcomes per dump."""
    tables = Tables(spark, data_dir)
    store = RawStore(spark, new_scratch_path(spark, "store"))
    table_names = [
        CATALOG_TABLE,
        LOG_TABLE,
        "exported_postings",
        "exported_observations",
    ]
    return import_dumps({name: tables[name] for name in table_names}, store)


def skill_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the skill dictionary to CSV, reload it and flag invalid entries."""
    csv_path = new_scratch_path(spark, "dictionary-csv")
    write_dictionary_csv(Tables(spark, data_dir)["skill_dictionary"], csv_path)
    return load_dictionary(spark, csv_path, new_scratch_path(spark, "configuration"))


def _prepare_backfill(tables: Tables, source: str) -> Load:
    segments = tables["search_segments"]
    return prepare_load(
        restore_archive(tables), copy_raw_store(tables), segments, source
    )
