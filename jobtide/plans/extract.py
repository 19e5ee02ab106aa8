"""Fetch search responses and write them to the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import is_blank
from jobtide.operators.pages import (
    EXTRACT_RUN_KEY,
    extract_page_payloads,
    summarize_runs,
    validate_pages,
)
from jobtide.operators.scale import lookup_join, union_with_label
from jobtide.schemas import ARCHIVE_FILE_KEY
from jobtide.sources.archive import Archive
from jobtide.sources.search_service import SearchService
from jobtide.sources.stored import replace_table


class SearchFailedError(RuntimeError):
    """Raised when the search service fails to return a valid page."""


def fetch_all(
    service: SearchService,
    segments: DataFrame,
    num_pages: int | None,
    started_at: datetime,
) -> DataFrame:
    """Fetch every segment's pages, raising SearchFailedError if any page is invalid.

    Use `service.fetch` instead to archive the successful runs and report the failed ones.
    """
    pages = service.fetch(segments, num_pages, started_at)
    invalid = validate_pages(pages).filter(F.col("page_jobs").isNull()).first()
    if invalid:
        raise SearchFailedError(
            f"bad page {invalid.page} for {invalid.search_country}/{invalid.search_role}"
        )
    return pages


def archive_pages(pages: DataFrame, archive: Archive, reports_folder: str) -> DataFrame:
    """Overwrite each archive file with the latest successful run for its segment and date.

    A run with an invalid page writes nothing. A run with no results writes one blank line, which
    readers skip, so that its file is emptied by the same commit that overwrites the others.

    Returns every run with its `run_failed` and `archived` flags, as written to `reports_folder`.
    """
    successful_start = F.when(~F.col("run_failed"), F.col("run_started_at"))
    latest_successful_start = F.max(successful_start).over(
        Window.partitionBy(ARCHIVE_FILE_KEY)
    )
    run_summaries = summarize_runs(validate_pages(pages)).withColumn(
        "archived", F.col("run_started_at").eqNullSafe(latest_successful_start)
    )
    runs = replace_table(run_summaries, reports_folder, "extract_runs")

    pages_to_archive = lookup_join(
        pages, runs.filter("archived"), EXTRACT_RUN_KEY, ["page"], how="inner"
    )
    lines = F.when(F.col("run_jobs") > 0, extract_page_payloads(F.col("body"))).when(
        F.col("page") == F.col("first_page"), F.array(F.lit(""))
    )
    archive.write(pages_to_archive, ["page", "response_id"], lines)
    return runs


def summarize_file_changes(
    lines_before: DataFrame, lines_after: DataFrame, runs: DataFrame
) -> DataFrame:
    """Report whether an extract kept, replaced or created each archive file, with record counts."""
    columns = [*ARCHIVE_FILE_KEY, (~is_blank(F.col("line_text"))).alias("is_record")]
    parts = {
        "before": lines_before.select(columns),
        "after": lines_after.select(columns),
        "written": runs.filter("archived").select(ARCHIVE_FILE_KEY),
    }
    is_before, is_after, is_written = (F.col("part") == name for name in parts)
    action = (
        F.when(~F.max(is_written), "kept")
        .when(F.max(is_before), "replaced")
        .otherwise("created")
    )
    return (
        union_with_label("part", parts)
        .groupBy(ARCHIVE_FILE_KEY)
        .agg(
            action.alias("action"),
            F.count_if(is_before & F.col("is_record")).alias("lines_before"),
            F.count_if(is_after & F.col("is_record")).alias("lines_after"),
        )
    )
