"""Profile the raw tables: row counts, data quality issues, payload fields and spelling variants."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.json_objects import json_type, with_json_object
from jobtide.functions.numbers import total
from jobtide.functions.text import normalize, trim_to_null
from jobtide.operators.exports import is_salary_range_inverted
from jobtide.operators.payloads import MAPPED_FIELDS
from jobtide.operators.scale import union_with_label
from jobtide.schemas import (
    ARCHIVE_FILE_KEY,
    OBSERVATION_KEY,
    POSTING_KEY,
    RUN_KEY,
    SEGMENT_KEY,
)


def row_counts(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table, with the table name in `label_column`."""
    row_count = F.count("*").alias("row_count")
    return union_with_label(
        label_column, {name: df.agg(row_count) for name, df in tables.items()}
    )


def observations_by_role_date(observations: DataFrame) -> DataFrame:
    """Count observations per role and date across all sources and countries."""
    key = ["search_role", "extract_date"]
    return (
        observations.groupBy(key)
        .agg(F.count("*").alias("observation_count"))
        .orderBy(key)
    )


def segment_volume(observations: DataFrame, extract_date: date) -> DataFrame:
    """Count observations per segment for one extract date."""
    daily_observations = observations.filter(F.col("extract_date") == extract_date)
    return daily_observations.groupBy(ARCHIVE_FILE_KEY).agg(
        F.count("*").alias("observation_count")
    )


def find_anomalous_runs(
    observations: DataFrame, lookback_runs: int = 7, factor: float = 2
) -> DataFrame:
    """Return runs whose row count is below baseline / `factor` or above baseline * `factor`.

    The baseline is the median of the previous `lookback_runs` runs for the same source and segment.
    """
    runs = observations.groupBy(RUN_KEY).agg(F.count("*").alias("observations"))
    segment_window = Window.partitionBy("source", *SEGMENT_KEY).orderBy("extract_date")
    lookback_window = segment_window.rowsBetween(-lookback_runs, -1)
    row_count = F.col("observations")
    baseline = F.col("usual_observations")
    anomaly_type = F.when(row_count * factor < baseline, "thin").when(
        row_count > baseline * factor, "swollen"
    )
    runs_with_baseline = runs.withColumn(
        "usual_observations", F.percentile(row_count, 0.5).over(lookback_window)
    )
    return runs_with_baseline.withColumn("finding", anomaly_type).dropna(
        subset="finding"
    )


def count_stored_per_run(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Count postings, observations and orphan observations per source, date and segment."""
    orphans = observations.join(catalog, POSTING_KEY, "left_anti")
    tables = {"postings": catalog, "observations": observations, "orphans": orphans}
    combined = union_with_label(
        "kind", {kind: table.select(RUN_KEY) for kind, table in tables.items()}
    )
    return combined.groupBy(RUN_KEY).agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in tables)
    )


def profile_postings(postings: DataFrame) -> DataFrame:
    """Return one row counting catalog rows, null required values and inverted salary ranges."""
    required_columns = ["job_id", "source", "raw_json"]
    return postings.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in required_columns
        ),
        F.count_if(is_salary_range_inverted()).alias("invalid_salary_range"),
    )


def profile_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row counting observations, null key values, orphans and duplicate keys.

    Observations are aggregated to one row per posting before the join to the catalog.
    """

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("rows")))

    context_columns = ["search_role", "search_country", "extract_date"]
    key_counts = observations.groupBy(OBSERVATION_KEY).agg(F.count("*").alias("rows"))
    posting_stats = key_counts.groupBy(POSTING_KEY).agg(
        *(
            count_rows_where(F.col(name).isNull()).alias(f"null_{name}")
            for name in context_columns
        ),
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.sum("rows").alias("rows"),
    )
    catalog_keys = (
        catalog.select(POSTING_KEY).distinct().withColumn("catalogued", F.lit(True))
    )
    return posting_stats.join(catalog_keys, POSTING_KEY, "left").agg(
        total("rows").alias("total_rows"),
        *(
            count_rows_where(F.col(name).isNull()).alias(f"null_{name}")
            for name in POSTING_KEY
        ),
        *(total(f"null_{name}").alias(f"null_{name}") for name in context_columns),
        count_rows_where(F.col("catalogued").isNull()).alias("orphan_rows"),
        total("repeated").alias("duplicate_groups"),
    )


def reconcile_catalog(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return postings that are missing from either table or whose first dates do not match."""
    catalog_dates = catalog.select(
        *POSTING_KEY, F.col("extract_date").alias("catalog_date")
    )
    observation_stats = observations.groupBy(POSTING_KEY).agg(
        F.min("extract_date").alias("first_observed_date"),
        F.count("*").alias("sightings"),
    )
    catalog_date = F.col("catalog_date")
    first_observed_date = F.col("first_observed_date")
    issue = (
        F.when(first_observed_date.isNull(), "never_observed")
        .when(catalog_date.isNull(), "orphan")
        .when(first_observed_date < catalog_date, "observed_earlier")
        .when(first_observed_date > catalog_date, "observed_later")
    )
    comparison = catalog_dates.join(observation_stats, POSTING_KEY, "full").select(
        *POSTING_KEY,
        issue.alias("issue"),
        catalog_date,
        first_observed_date,
        F.coalesce("sightings", F.lit(0)).alias("observation_count"),
    )
    return comparison.dropna(subset="issue")


def payload_field_inventory(postings: DataFrame) -> DataFrame:
    """List top-level payload fields per source and JSON type, flagging those the loader maps."""
    parsed = with_json_object(
        postings, "members", F.col("raw_json"), "map<string, variant>"
    )
    fields = parsed.select(
        "source",
        "extract_date",
        F.reverse(F.map_keys("members")).alias("names_from_end"),
        F.posexplode("members").alias("index", "field_name", "value"),
    )
    # If a payload has duplicate keys, keep the last occurrence.
    position_from_end = F.array_position("names_from_end", F.col("field_name"))
    return (
        fields.filter(position_from_end == F.size("names_from_end") - F.col("index"))
        .groupBy("source", "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("postings"),
            F.min("extract_date").alias("first_extract_date"),
            F.max("extract_date").alias("last_extract_date"),
        )
        .withColumn("is_mapped", F.col("field_name").isin(MAPPED_FIELDS))
    )


def profile_locations(postings: DataFrame) -> DataFrame:
    """Count postings and spellings per country and normalised location, with the top spelling."""
    spelling = F.col("spelling")
    spelling_counts = postings.groupBy(
        "search_country", trim_to_null("location").alias("spelling")
    ).count()
    most_frequent = F.min(
        F.when(
            spelling.isNotNull(),
            F.struct((-spelling_counts["count"]).alias("n"), spelling),
        )
    )
    return spelling_counts.groupBy(
        "search_country", normalize(spelling).alias("location_key")
    ).agg(
        F.sum("count").alias("postings"),
        F.count(spelling).alias("spellings"),
        most_frequent["spelling"].alias("top_spelling"),
        F.coalesce(-most_frequent["n"], F.lit(0)).alias("top_spelling_postings"),
    )
