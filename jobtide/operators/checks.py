"""Data quality checks that report violations. Valid data produces no rows or zero failures."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import hours_between
from jobtide.operators.scale import lookup_join
from jobtide.schemas import POSTING_KEY

WARN_HOURS = 24
ERROR_HOURS = 48


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count nulls in the required columns, by id and column name."""
    null_columns = (F.when(F.col(name).isNull(), name) for name in required_columns)
    exploded = df.select("id", F.explode(F.array(*null_columns)).alias("column_name"))
    return _count_by_all_columns(exploded.dropna(subset="column_name"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts. Keys containing a null are ignored."""
    return _count_by_all_columns(df.select(*key).dropna()).filter(
        F.col("row_count") > 1
    )


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return values outside each column's accepted list, with row counts. Nulls are allowed."""
    invalid_values = [
        F.when(~F.col(name).isin(*values), F.col(name)).alias(name)
        for name, values in accepted_values.items()
    ]
    return _count_by_all_columns(
        df.select(invalid_values).unpivot([], None, "column_name", "bad_value").dropna()
    )


def find_orphan_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return observation ids whose posting key has no nulls and is missing from the catalog.

    `job_id_known` flags orphans that a check on the job id alone would miss, because another
    source has the same id.
    """
    keys = (
        observations.select(*POSTING_KEY, F.lit(False).alias("catalogued"))
        .unionByName(catalog.select(*POSTING_KEY, F.lit(True).alias("catalogued")))
        .dropna(subset="job_id")
        .groupBy(POSTING_KEY)
        .agg(F.max("catalogued").alias("catalogued"))
    )
    job_id_known = F.max("catalogued").over(Window.partitionBy("job_id"))
    orphan_keys = keys.withColumn("job_id_known", job_id_known).filter(
        ~F.col("catalogued")
    )
    observed_keys = observations.select("id", *POSTING_KEY)
    orphans = lookup_join(
        observed_keys, orphan_keys, POSTING_KEY, spread_by=["id"], how="inner"
    )
    return _count_by_all_columns(orphans.select("id", *POSTING_KEY, "job_id_known"))


def summarize_upper_bound(
    df: DataFrame, value_column: str, bound_column: str
) -> DataFrame:
    """Return a one-row summary of an upper bound check, skipping rows where either side is null."""
    failures = F.count_if(F.col(value_column) > F.col(bound_column))
    return df.agg(
        F.count(F.col(value_column) <= F.col(bound_column)).alias("checked_rows"),
        failures.alias("failures"),
        F.count_if(F.col(value_column) == F.col(bound_column)).alias("rows_at_bound"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
    )


def freshness_status(
    hours: Column, warn_hours: float = WARN_HOURS, error_hours: float = ERROR_HOURS
) -> Column:
    """Return 'pass' up to `warn_hours`, 'warn' up to `error_hours`, and 'error' if older or null."""
    return (
        F.when(hours <= warn_hours, "pass")
        .when(hours <= error_hours, "warn")
        .otherwise("error")
    )


def freshness(
    df: DataFrame,
    load_time_column: str,
    check_times: Sequence[datetime],
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> DataFrame:
    """Return the age and freshness status of a table's latest row at each check time."""
    latest_load = df.agg(F.max(load_time_column).alias("newest_at"))
    checks = latest_load.select(
        F.explode(F.lit(list(check_times))).alias("as_of"), "newest_at"
    )
    age = hours_between("newest_at", "as_of")
    return checks.withColumns(
        {"age_hours": age, "status": freshness_status(age, warn_hours, error_hours)}
    )


def _count_by_all_columns(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("row_count"))
