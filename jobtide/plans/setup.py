"""Initialize a data folder for the jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import defaults
from jobtide.operators.scale import union_with_label
from jobtide.plans.merge import merge_observations, merge_postings
from jobtide.sources import files
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE, RawStore
from jobtide.sources.tables import Tables


def initialize(
    spark: SparkSession, folder: str, import_from: str | None = None
) -> DataFrame:
    """Create the configuration and raw tables without modifying existing data.

    With `import_from`, the tables found in that folder are imported. Raw tables go through
    `import_dumps`, whose report is returned. Tables that are not imported are created with the
    default configuration, or empty.
    """
    target = Tables(spark, folder)
    origin = (
        Tables(spark, files.require_path_exists(spark, import_from))
        if import_from
        else target
    )
    for name, default_df in defaults.configuration(spark).items():
        df = origin[name] if files.exists(spark, origin.path(name)) else default_df
        df.write.mode("ignore").parquet(target.path(name))

    dumps = {name: origin.or_empty(name) for name in (CATALOG_TABLE, LOG_TABLE)}
    if not import_from:
        dumps = {name: df.limit(0) for name, df in dumps.items()}
    return import_dumps(dumps, RawStore(spark, folder))


def import_dumps(dumps: Mapping[str, DataFrame], store: RawStore) -> DataFrame:
    """Validate and merge named dumps of postings or observations, in order.

    Rejected rows are written to `quarantine/<name>` in the store with their reason. Returns, per
    dump and outcome, the row count, the id range, and the table's row count after that dump.
    """
    reports = {}
    for name, dump in dumps.items():
        is_log = "observed_at" in dump.columns
        merge = merge_observations if is_log else merge_postings
        outcomes = merge(dump, store, f"{store.folder}/quarantine/{name}")
        stored_count = F.lit(
            (store.observations() if is_log else store.postings()).count()
        )
        reports[name] = _count_rows_by_outcome(outcomes).withColumn(
            "stored_rows", stored_count.cast("long")
        )
    return union_with_label("table_name", reports)


def _count_rows_by_outcome(outcomes: DataFrame) -> DataFrame:
    """Count rows by outcome: one insert per inserted id, with all other valid rows as duplicates."""
    outcome = F.col("outcome")
    row_count = F.col("row_count")
    inserted_count = (outcome == "inserted").cast("long")
    is_valid = outcome.isin("inserted", "superseded", "already_present")
    skipped_outcome = F.when(is_valid, "duplicate").otherwise(outcome)
    outcome_counts = F.stack(
        F.lit(2),
        F.lit("inserted"),
        inserted_count,
        skipped_outcome,
        row_count - inserted_count,
    )
    return (
        outcomes.select("id", outcome_counts.alias("outcome", "row_count"))
        .filter(row_count > 0)
        .groupBy("outcome")
        .agg(F.sum(row_count), F.min("id"), F.max("id"))
        .toDF("outcome", "row_count", "min_id", "max_id")
    )
