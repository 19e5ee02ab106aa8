"""Queries that replay historical data in batches through the streaming and incremental jobs."""

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.groups import GROUP, fingerprint
from jobtide.plans.incremental import LatestPostings, SkillFacts
from jobtide.queries.workspace import (
    ARCHIVED_SOURCE,
    catalog_skill_lists,
    copy_raw_store,
)
from jobtide.schemas import ARCHIVE_FILE_KEY, POSTING_KEY, SEGMENT_KEY
from jobtide.sources.scratch import materialize, new_scratch_path
from jobtide.sources.tables import Tables
from jobtide.streaming.demand import RoleDemandStream, SkillDemandStream
from jobtide.streaming.freshness import FreshnessGapStream
from jobtide.streaming.ingest import CatalogStream, ObservationStream
from jobtide.streaming.job import replay
from jobtide.streaming.lifetimes import LifetimeStream

# Load timestamps that mark the boundaries between consecutive observation batches.
BATCH_STARTS = (
    dt.datetime(2026, 1, 14, 12, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 1, 22, tzinfo=dt.timezone.utc),
)


def stream_posting_catalog(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Stream the archive lines and return the postings appended to the catalog."""
    tables = Tables(spark, data_dir)
    job = CatalogStream(
        spark, new_scratch_path(spark, "stream"), copy_raw_store(tables), source
    )
    return replay(job, tables["archive_lines"], "line_id").select(
        *POSTING_KEY,
        "line_id",
        "job_title",
        "company_name",
        "location",
        "description",
        "salary_min",
        "salary_max",
        "created_at",
        *ARCHIVE_FILE_KEY,
    )


def stream_observation_log(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Stream the archive lines and return the observations appended to the log."""
    tables = Tables(spark, data_dir)
    job = ObservationStream(
        spark, new_scratch_path(spark, "stream"), copy_raw_store(tables), source
    )
    return replay(job, tables["archive_lines"], "line_id")


def stream_role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations to maintain daily role demand and its inflation from duplicates."""
    tables = Tables(spark, data_dir)
    posting_groups = materialize(
        fingerprint(tables.postings).select(*POSTING_KEY, GROUP)
    )
    job = RoleDemandStream(spark, new_scratch_path(spark, "stream"), posting_groups)
    return replay(job, tables.observations, "observed_at")


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the postings to count new postings and new posting groups per skill, country and day."""
    tables = Tables(spark, data_dir)
    job = SkillDemandStream(spark, new_scratch_path(spark, "stream"), tables.dictionary)
    return replay(job, tables.postings, "loaded_at")


def stream_posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations to track when each posting was first and last observed."""
    job = LifetimeStream(spark, new_scratch_path(spark, "stream"))
    lifetimes = replay(job, Tables(spark, data_dir).observations, "observed_at")
    metric_columns = [
        "first_observed_date",
        "latest_extract_date",
        "times_observed",
        "sightings",
    ]
    return lifetimes.select(*POSTING_KEY, *metric_columns, *SEGMENT_KEY)


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations to detect freshness gaps for each source and segment."""
    job = FreshnessGapStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, Tables(spark, data_dir).observations, "observed_at")


def incremental_skill_demand(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[dt.datetime] = BATCH_STARTS,
) -> DataFrame:
    """Update the daily skill facts incrementally, overwriting only the dates each batch affects."""
    tables = Tables(spark, data_dir)
    facts = SkillFacts(spark, new_scratch_path(spark, "facts"))
    skill_lists = materialize(catalog_skill_lists(tables))
    for batch_id, observations in _split_into_batches(
        tables.observations, batch_starts
    ):
        facts.apply(batch_id, observations, skill_lists)
    return facts.read()


def latest_postings_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[dt.datetime] = BATCH_STARTS,
) -> DataFrame:
    """Upsert posting lifetimes in batches. Late-arriving files never overwrite newer observations."""
    tables = Tables(spark, data_dir)
    latest_postings = LatestPostings(spark, new_scratch_path(spark, "latest"))
    for batch_id, observations in _split_into_batches(
        tables.observations, batch_starts
    ):
        latest_postings.apply(batch_id, observations, tables["job_postings"])
    return latest_postings.read()


def _split_into_batches(
    observations: DataFrame, batch_starts: Sequence[dt.datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split all observations at the given load timestamps and yield batches with IDs starting at 1."""
    start_conditions = [
        F.lit(True),
        *(F.col("observed_at") >= start for start in batch_starts),
        F.lit(False),
    ]
    for batch_id, (batch_started, next_batch_started) in enumerate(
        pairwise(start_conditions), 1
    ):
        yield batch_id, observations.filter(batch_started & ~next_batch_started)
