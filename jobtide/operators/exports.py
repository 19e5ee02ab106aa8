"""Validate rows exported by a collector that enforces no constraints.

Rows with the same id are exact duplicates, so outcomes are reported per id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import any_null
from jobtide.operators.scale import lookup_join
from jobtide.schemas import OBSERVATION_KEY, POSTING_KEY

REQUIRED_POSTING_COLUMNS = [*OBSERVATION_KEY, "raw_json", "loaded_at"]
REQUIRED_OBSERVATION_COLUMNS = [*OBSERVATION_KEY, "observed_at"]


def is_salary_range_inverted() -> Column:
    """Return whether both salaries are non-null and the minimum exceeds the maximum."""
    return F.col("salary_min") > F.col("salary_max")


def validate_postings(exported: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each posting: missing_value, salary_range, or null if valid."""
    reason = F.when(any_null(REQUIRED_POSTING_COLUMNS), "missing_value")
    return exported.withColumn(
        "reason", reason.when(is_salary_range_inverted(), "salary_range")
    )


def validate_observations(exported: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each observation: missing_value, orphan, or null if valid."""
    referenced_keys = exported.select(POSTING_KEY).dropna().distinct()
    orphan_keys = referenced_keys.join(catalog, POSTING_KEY, "left_anti").withColumn(
        "orphan", F.lit(True)
    )
    flagged = lookup_join(exported, orphan_keys, POSTING_KEY, spread_by=["id"])
    reason = F.when(any_null(REQUIRED_OBSERVATION_COLUMNS), "missing_value")
    return flagged.withColumn("reason", reason.when(F.col("orphan"), "orphan")).drop(
        "orphan"
    )


def summarize_merge_outcomes(
    validated: DataFrame, inserted: DataFrame, key: list[str]
) -> DataFrame:
    """Return the merge outcome and row count for each exported id.

    The outcome is the row's rejection reason if it has one. Otherwise it is inserted, superseded
    if another id was inserted for its key, or already_present if none was.
    """
    inserted_ids = inserted.select(*key, F.col("id").alias("winner"))
    outcome = F.coalesce(
        "reason",
        F.when(F.col("winner").isNull(), "already_present")
        .when(F.col("winner") == F.col("id"), "inserted")
        .otherwise("superseded"),
    )
    id_counts = validated.groupBy("id", *key, "reason").agg(
        F.count("*").alias("row_count")
    )
    joined = lookup_join(id_counts, inserted_ids, key, spread_by=["id"])
    return joined.select("id", *key, "row_count", outcome.alias("outcome"))
