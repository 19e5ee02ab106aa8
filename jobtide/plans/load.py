"""Load archive files into the catalog and the observation log.

Files are processed by date and, within a date, in search segment order. Each file is loaded in
full or not at all. One load can cover any number of dates, with the same result as loading them
sequentially, so a backfill reads the catalog's keys only once.
"""

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.payloads import bad_lines, map_valid_lines, validate_lines
from jobtide.operators.scale import collect_bounded, union_all, semi_join_batch
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import ARCHIVE_FILE_KEY, SEGMENT_KEY
from jobtide.sources.archive import Archive, ArchiveFile
from jobtide.sources.raw_store import RawStore
from jobtide.sources.scratch import materialize
from jobtide.sources.stored import read_or_empty, replace_table
from jobtide.sources.tables import create_literal_df

_TICK = dt.timedelta(microseconds=1)
_FILE_KEY_SCHEMA = "search_country string, search_role string, extract_date date"
_FILE_REQUEST_SCHEMA = f"{_FILE_KEY_SCHEMA}, present boolean"
_FILE_AUDIT_SCHEMA = f"""
    {_FILE_KEY_SCHEMA}, source string, signature string, loaded_at timestamp, records bigint,
    bad_lines bigint, status string
"""
_ARRIVAL_ORDER = ["loaded_at", "position"]


@dataclass(frozen=True)
class Load:
    """Validated archive files, ready to be written to the store. Created by `prepare_load`."""

    store: RawStore
    source: str
    dates: list[dt.date]
    load_times: tuple[dt.datetime, dt.datetime]
    files: DataFrame
    records: DataFrame

    @cached_property
    def new_postings(self) -> DataFrame:
        """The location of each new posting's first record, computed without shuffling payloads."""
        return materialize(
            self.store.unknown_postings(self.records.drop("line_text"), _ARRIVAL_ORDER)
        )

    @cached_property
    def new_observations(self) -> DataFrame:
        """The observations not yet in the log, including those of existing postings."""
        observations = self.records.withColumn("observed_at", F.col("loaded_at"))
        return materialize(
            self.store.unknown_observations(observations, "loaded_at", self.dates)
        )

    def run(self) -> "Load":
        """Write postings before observations, so an interruption leaves no orphan observations."""
        self.store_postings()
        self.finish()
        return self

    def finish(self) -> None:
        """Write the observations, then record the files in the store's `load_reports` table."""
        self.store_observations()
        self.files.coalesce(1).write.mode("append").parquet(_reports_path(self.store))

    def store_postings(self) -> None:
        """Append the new postings. Only their lines are fully parsed."""
        first_records = semi_join_batch(self.records, self.new_postings, _ARRIVAL_ORDER)
        self.store.append_postings(map_valid_lines(first_records, self.source))

    def store_observations(self) -> None:
        """Append the new observations."""
        self.store.append_observations(self.new_observations)

    def stamped(self, timestamp_col: str) -> Column:
        """Return a predicate matching the rows inserted by this load, based on their load timestamp."""
        return F.col(timestamp_col).between(*self.load_times)

    def audit(self) -> DataFrame:
        """Return each file's status and read, inserted and skipped counts for a completed load."""
        return _audit_loads([self])


def load_days(
    archive: Archive,
    store: RawStore,
    segments: DataFrame,
    source: str,
    days: Iterable[dt.date],
) -> DataFrame:
    """Load each day, oldest first, and return the audit. A day stops at its first failing file.

    Validation does not read the store, so the days are validated concurrently. A day's
    observations are written after its postings, concurrently with the next day's postings.
    """
    listed = _listed(segments)
    start = dt.datetime.now(dt.timezone.utc)
    load_args = (
        (start + i * len(listed) * _TICK, [day])
        for i, day in enumerate(sorted(set(days)))
    )
    prepare = partial(
        _build_load, archive, store, listed, source, stop_at_failure=True, finished={}
    )
    actions = [partial(prepare, *args) for args in list(load_args) or [(start, [])]]
    loads = run_concurrently(store.spark, actions)
    pending_writes = []
    for load in loads:
        run_concurrently(store.spark, [load.store_postings, *pending_writes])
        pending_writes = [load.finish]
    loads[-1].finish()
    return _audit_loads(loads)


def prepare_load(
    archive: Archive,
    store: RawStore,
    segments: DataFrame,
    source: str,
    dates: Iterable[dt.date] | None = None,
    stop_at_failure: bool = False,
    skip_unchanged: bool = False,
) -> Load:
    """Read and validate the segments' files for the given dates, or for all archived dates.

    A file's status is 'missing', 'rejected' if it has an invalid line, or 'loaded'. With
    `stop_at_failure`, the files after a date's first failure are 'not_reached'. With
    `skip_unchanged`, a file is not read if its signature matches one from a completed load: it is
    marked 'unchanged', or remains 'rejected'. Nothing is written to the store yet.
    """
    dates = sorted(
        {file.extract_date for file in archive.files()} if dates is None else set(dates)
    )
    processed_files = _get_processed_files(store, source) if skip_unchanged else {}
    start = dt.datetime.now(dt.timezone.utc)
    listed = _listed(segments)
    return _build_load(
        archive, store, listed, source, start, dates, stop_at_failure, processed_files
    )


def scan_files(
    archive: Archive, segments: DataFrame, dates: Iterable[dt.date]
) -> DataFrame:
    """Inspect the segments' files for the given dates without loading them.

    A file's status is 'missing', 'malformed' if any line is not a JSON object, or 'ok'. Files with
    status 'ok' also report their record count and their first and last job ids.
    """
    requested = _list_files_in_load_order(_listed(segments), dates)
    archived = archive.files()
    requested_df = create_literal_df(
        archive.spark, [(*f, f in archived) for f in requested], _FILE_REQUEST_SCHEMA
    )
    aggregations = {
        "records": F.count("*"),
        "first_job_id": F.min_by("job_id", "position"),
        "last_job_id": F.max_by("job_id", "position"),
    }
    lines = validate_lines(archive.read(requested))
    file_stats = lines.groupBy(ARCHIVE_FILE_KEY).agg(
        F.max(F.col("reason") == "malformed").alias("malformed"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    error_status = F.when(~F.col("present"), "missing").when(
        F.col("malformed"), "malformed"
    )
    stat_cols = (
        F.when(error_status.isNull(), F.col(name)).alias(name) for name in aggregations
    )
    scanned = requested_df.join(file_stats, ARCHIVE_FILE_KEY, "left").fillna(0)
    return scanned.select(
        *ARCHIVE_FILE_KEY, error_status.otherwise("ok").alias("status"), *stat_cols
    )


def quarantine_bad_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines that would fail a load, with their text and reason, and return the table."""
    return replace_table(bad_lines(lines), folder, "bad_lines")


def _listed(segments: DataFrame) -> list[tuple[str, str]]:
    rows = sorted(
        collect_bounded(segments.select("load_order", *SEGMENT_KEY), "search segments")
    )
    return list(dict.fromkeys((row.search_country, row.search_role) for row in rows))


def _list_files_in_load_order(
    listed: list[tuple[str, str]], dates: Iterable[dt.date]
) -> list[ArchiveFile]:
    return [ArchiveFile(*segment, day) for day in dates for segment in listed]


def _reports_path(store: RawStore) -> str:
    return f"{store.folder}/load_reports.parquet"


def _get_processed_files(store: RawStore, source: str) -> dict[tuple, str]:
    """Map each file key and signature from completed loads to 'unchanged' or 'rejected'."""
    reports = read_or_empty(
        store.spark, _reports_path(store), _FILE_AUDIT_SCHEMA
    ).filter(F.col("source") == source)
    processed = reports.filter(F.col("status").isin("loaded", "rejected"))
    rows = collect_bounded(
        processed.select(*ARCHIVE_FILE_KEY, "signature", "status").distinct(), "files"
    )
    return {
        row[:-1]: "unchanged" if row.status == "loaded" else row.status for row in rows
    }


def _build_load(
    archive: Archive,
    store: RawStore,
    listed: list[tuple[str, str]],
    source: str,
    start: dt.datetime,
    dates: list[dt.date],
    stop_at_failure: bool,
    finished: dict[tuple, str],
) -> Load:
    requested = _list_files_in_load_order(listed, dates)
    signatures = {
        file: archive.signature(file) for file in archive.files(dates) & set(requested)
    }
    unprocessed = [
        file
        for file, signature in signatures.items()
        if (*file, signature) not in finished
    ]
    lines = materialize(validate_lines(archive.read(unprocessed)))
    counts_df = lines.groupBy(ARCHIVE_FILE_KEY).agg(F.count("*"), F.count("reason"))
    counts = {
        row[:3]: row[3:] for row in collect_bounded(counts_df, "files", len(requested))
    }

    audit_rows, failed_dates = [], set()
    for i, file in enumerate(requested):
        signature, (record_count, invalid_count) = signatures.get(file), counts.get(
            file, (0, 0)
        )
        status = (
            "missing"
            if signature is None
            else "rejected" if invalid_count else "loaded"
        )
        status = finished.get((*file, signature), status)
        if file.extract_date in failed_dates:
            status = "not_reached"
        elif stop_at_failure and status in ("missing", "rejected"):
            failed_dates.add(file.extract_date)
        # Give each file a unique load timestamp as a tiebreaker: if a posting is observed in
        # several segments on one date, the segment loaded last counts as its latest.
        audit_rows.append(
            (
                *file,
                source,
                signature,
                start + i * _TICK,
                record_count,
                invalid_count,
                status,
            )
        )
    files = create_literal_df(archive.spark, audit_rows, _FILE_AUDIT_SCHEMA)

    # At most one row per entry of `requested`, so the broadcast size is bounded.
    loaded_files = files.filter(F.col("status") == "loaded").select(
        *ARCHIVE_FILE_KEY, "source", "loaded_at"
    )
    record_count = lines.join(F.broadcast(loaded_files), ARCHIVE_FILE_KEY)
    return Load(
        store,
        source,
        dates,
        (start, start + len(audit_rows) * _TICK),
        files,
        record_count,
    )


def _audit_loads(loads: Sequence[Load]) -> DataFrame:
    audit_df = union_all(load.files for load in loads)
    counts = {"read_records": F.col("records")}
    inserts = {
        "postings": [load.new_postings for load in loads],
        "observations": [load.new_observations for load in loads],
    }
    for table, dfs in inserts.items():
        insert_counts = (
            union_all(dfs).groupBy(ARCHIVE_FILE_KEY).agg(F.count("*").alias(table))
        )
        audit_df = audit_df.join(insert_counts, ARCHIVE_FILE_KEY, "left").fillna(0)
        counts[f"inserted_{table}"] = F.col(table)
        counts[f"skipped_{table}"] = F.col("records") - F.col(table)
    is_loaded = F.col("status") == "loaded"
    count_cols = (
        F.when(is_loaded, count).alias(name) for name, count in counts.items()
    )
    return audit_df.select("extract_date", *SEGMENT_KEY, "status", *count_cols)
