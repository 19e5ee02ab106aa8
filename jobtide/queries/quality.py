"""Data quality checks, freshness checks and profiling for the raw tables and unvalidated exports."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtide.defaults import ACCEPTED_SEGMENTS, CATEGORIES
from jobtide.functions.text import trim_to_null
from jobtide.operators import checks, demand, profiles, rules, versions
from jobtide.operators.exports import (
    REQUIRED_OBSERVATION_COLUMNS,
    REQUIRED_POSTING_COLUMNS,
)
from jobtide.operators.payloads import map_lines
from jobtide.operators.scale import union_with_label
from jobtide.plans.batch_run import check_raw_freshness
from jobtide.plans.models import build_models, get_model_inputs
from jobtide.queries import models
from jobtide.queries.workspace import ARCHIVED_SOURCE
from jobtide.schemas import OBSERVATION_KEY, POSTING_KEY
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE
from jobtide.sources.scratch import materialize, new_scratch_path
from jobtide.sources.tables import Tables

CHECK_TIMES = (
    dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc),
)

_CATALOG_OF = {LOG_TABLE: CATALOG_TABLE, "exported_observations": "exported_postings"}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run every declared data test, and return the failure count per test."""
    tables = Tables(spark, data_dir)
    relations = build_models(
        get_model_inputs(tables), new_scratch_path(spark, "models")
    )
    return rules.quality_report(tables["quality_rules"], relations)


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[dt.datetime] = CHECK_TIMES
) -> DataFrame:
    """Check catalog and observation log freshness: warn after 24 hours, error after 48."""
    return check_raw_freshness(Tables(spark, data_dir), check_times)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported rows with nulls in required columns. Space-only titles count as null."""
    tables = Tables(spark, data_dir)
    postings = tables["exported_postings"].withColumn(
        "job_title", trim_to_null("job_title")
    )
    observations = tables["exported_observations"]
    violations = {
        "exported_postings": checks.find_missing_values(
            postings, [*REQUIRED_POSTING_COLUMNS, "job_title"]
        ),
        "exported_observations": checks.find_missing_values(
            observations, REQUIRED_OBSERVATION_COLUMNS
        ),
    }
    return union_with_label("table_name", violations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate job IDs, posting keys and observation keys in the exports."""
    tables = Tables(spark, data_dir)
    violations = {
        "posting_job_id": checks.find_duplicate_keys(
            tables["exported_postings"], ["job_id"]
        ),
        "posting_key": checks.find_duplicate_keys(
            tables["exported_postings"], POSTING_KEY
        ),
        "observation_key": checks.find_duplicate_keys(
            tables["exported_observations"], OBSERVATION_KEY
        ),
    }
    return union_with_label("check_name", violations).select(
        "check_name", *OBSERVATION_KEY, "row_count"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each country, role and category code that is not an accepted value."""
    tables = Tables(spark, data_dir)
    accepted = dict.fromkeys([*_CATALOG_OF, *_CATALOG_OF.values()], ACCEPTED_SEGMENTS)
    accepted["skill_taxonomy"] = {"category": list(CATEGORIES)}
    violations = {
        name: checks.find_unaccepted_values(tables[name], accepted[name])
        for name in accepted
    }
    return union_with_label("table_name", violations)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw and exported observations with no matching posting in the corresponding catalog."""
    tables = Tables(spark, data_dir)
    violations = {
        log_table: checks.find_orphan_observations(
            tables[log_table], tables[catalog_table]
        )
        for log_table, catalog_table in _CATALOG_OF.items()
    }
    columns = ["table_name", "id", *POSTING_KEY, "row_count", "job_id_known"]
    return union_with_label("table_name", violations).select(columns)


def check_row_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that deduplicated counts do not exceed source counts and salary_min <= salary_max."""
    daily_demand = materialize(models.skill_demand_daily(spark, data_dir))
    segment_demand = demand.segment_skill_demand(daily_demand)
    exported_postings = Tables(spark, data_dir)["exported_postings"]
    bounds = {
        "skill_demand_daily": (
            daily_demand,
            "deduped_posting_group_count",
            "posting_count",
        ),
        "segment_skill_demand": (
            segment_demand,
            "deduped_total_skill_mentions",
            "total_skill_mentions",
        ),
        "exported_postings": (exported_postings, "salary_min", "salary_max"),
    }
    return union_with_label(
        "model_name",
        {name: checks.summarize_upper_bound(*bounds[name]) for name in bounds},
    )


def posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required values and inverted salary ranges in the catalog and its export."""
    tables = Tables(spark, data_dir)
    table_profiles = {
        name: profiles.profile_postings(tables[name]) for name in _CATALOG_OF.values()
    }
    return union_with_label("table_name", table_profiles)


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan rows and duplicate keys in the observation log and its export."""
    tables = Tables(spark, data_dir)
    table_profiles = {
        log_table: profiles.profile_observations(
            tables[log_table], tables[catalog_table]
        )
        for log_table, catalog_table in _CATALOG_OF.items()
    }
    return union_with_label("table_name", table_profiles)


def raw_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the catalog and the observation log."""
    tables = Tables(spark, data_dir)
    return profiles.row_counts(
        "table_name", {name: tables[name] for name in (CATALOG_TABLE, LOG_TABLE)}
    )


def observations_by_role_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per role and date to help detect low-volume or missing runs."""
    return profiles.observations_by_role_date(Tables(spark, data_dir).observations)


def segment_volume(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 1, 30)
) -> DataFrame:
    """Count observations per country and role for the given day."""
    return profiles.segment_volume(Tables(spark, data_dir).observations, day)


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose volume is less than half or more than twice their search's trailing median."""
    return profiles.find_anomalous_runs(Tables(spark, data_dir).observations)


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unobserved postings, orphan observations and mismatched first-observed dates."""
    tables = Tables(spark, data_dir)
    return profiles.reconcile_catalog(tables[CATALOG_TABLE], tables[LOG_TABLE])


def discarded_posting_changes(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Diff each posting's latest archived version against the first version, which the catalog keeps."""
    tables = Tables(spark, data_dir)
    archived_postings = map_lines(tables.spread("archive_lines"), source)
    return versions.find_discarded_changes(archived_postings, tables[CATALOG_TABLE])


def posting_versions(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Build each archived posting's version history, with validity dates and changed fields."""
    lines = Tables(spark, data_dir).spread("archive_lines")
    return versions.build_version_history(map_lines(lines, source))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in stored payloads to identify those the loader does not map."""
    return profiles.payload_field_inventory(Tables(spark, data_dir).postings)


def location_value_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of spelling variants and the most frequent spelling for each location."""
    return profiles.profile_locations(Tables(spark, data_dir)[CATALOG_TABLE])
