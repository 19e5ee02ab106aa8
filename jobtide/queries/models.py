"""Queries for individual analytical models and full model builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import demand, groups, lifetimes, staging, tagging
from jobtide.operators.groups import fingerprint
from jobtide.operators.profiles import row_counts
from jobtide.operators.rules import read_rules
from jobtide.plans import gated_build, models
from jobtide.plans.batch_run import run_batch
from jobtide.queries.workspace import (
    ARCHIVED_SOURCE,
    catalog_skill_lists,
    restore_archive,
    copy_raw_store,
)
from jobtide.sources.scratch import new_scratch_path
from jobtide.sources.tables import Tables, create_literal_df


def stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting catalog with cleaned text and each posting's publication date."""
    return staging.stage_postings(Tables(spark, data_dir)["job_postings"])


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation log with a deterministic ID for each row."""
    return staging.stage_observations(Tables(spark, data_dir).observations)


def posting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting a fingerprint shared by all listings of the same advert."""
    return groups.posting_groups(
        staging.stage_postings(Tables(spark, data_dir).postings)
    )


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each posting with the dictionary skills mentioned in its description."""
    tables = Tables(spark, data_dir)
    return tagging.posting_skills(
        staging.stage_postings(tables.postings), tables.dictionary
    )


def role_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and posting groups per source, date, country and role."""
    tables = Tables(spark, data_dir)
    return demand.role_demand_daily(tables.observations, fingerprint(tables.postings))


def skill_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and posting groups per source, date, country, role and skill."""
    tables = Tables(spark, data_dir)
    return demand.skill_demand_daily(tables.observations, catalog_skill_lists(tables))


def segment_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each skill's demand per source, country and role across all runs."""
    return demand.segment_skill_demand(skill_demand_daily(spark, data_dir))


def deduped_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated skill demand per source, country and role with simpler column names."""
    return demand.deduped_skill_demand(segment_skill_demand(spark, data_dir))


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed posting with its group, lifetime and last observed segment."""
    tables = Tables(spark, data_dir)
    fingerprinted = fingerprint(staging.stage_postings(tables.postings))
    return lifetimes.latest_postings(tables.observations, fingerprinted)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine models and return each model's materialization type and row count."""
    inputs = models.get_model_inputs(Tables(spark, data_dir))
    built_models = models.build_models(inputs, new_scratch_path(spark, "models"))
    materialization = F.when(F.col("model_name").isin(models.VIEWS), "view").otherwise(
        "table"
    )
    counts = row_counts(
        "model_name", {name: built_models[name] for name in models.MODEL_DEPENDENCIES}
    )
    return counts.select(
        "model_name", materialization.alias("materialized"), "row_count"
    )


def build_with_test_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models per source, skipping anything downstream of a failed test."""
    tables = Tables(spark, data_dir)
    inputs = models.get_model_inputs(tables)
    rules = read_rules(tables["quality_rules"])
    outcomes = gated_build.build_with_test_gate(
        inputs, rules, new_scratch_path(spark, "models")
    )
    return create_literal_df(spark, outcomes, gated_build.OUTCOME_SCHEMA)


def recurring_batch_run(
    spark: SparkSession, data_dir: str, source: str = ARCHIVED_SOURCE
) -> DataFrame:
    """Extract, archive, load, check freshness, rebuild and test, then return daily role demand."""
    tables = Tables(spark, data_dir)
    archive = restore_archive(tables)
    store = copy_raw_store(tables)
    output_dir = new_scratch_path(spark, "batch")
    results = run_batch(
        tables["search_pages"], archive, store, tables, source, output_dir
    )
    return results["role_demand_daily"].drop("role_demand_daily_id")
