"""Shared query helpers that build scratch copies and skill lists from the input tables."""

from pyspark.sql import DataFrame

from jobtide.operators.demand import build_skill_lists
from jobtide.operators.groups import fingerprint
from jobtide.operators.tagging import tag_postings
from jobtide.sources.archive import Archive
from jobtide.sources.raw_store import RawStore
from jobtide.sources.scratch import new_scratch_path
from jobtide.sources.tables import Tables

# The source that the search_pages and archive_lines tables come from.
ARCHIVED_SOURCE = "feed_a"


def restore_archive(tables: Tables) -> Archive:
    """Restore the archive's directory layout in scratch storage from the archive_lines table."""
    archive = Archive(tables.spark, new_scratch_path(tables.spark, "archive"))
    archive.restore(tables["archive_lines"])
    return archive


def catalog_skill_lists(tables: Tables) -> DataFrame:
    """Build skill lists for the entire catalog in a single pass over the descriptions."""
    return build_skill_lists(
        tag_postings(fingerprint(tables.postings), tables.dictionary), tables.dictionary
    )


def copy_raw_store(tables: Tables) -> RawStore:
    """Create a scratch copy of the two raw tables that a job can append to."""
    return RawStore(
        tables.spark, new_scratch_path(tables.spark, "store"), copy_of=tables.folder
    )
