"""Compact the small files that incremental loads create in the catalog and the observation log."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.operators.scale import collect_bounded, lookup_join, union_with_label
from jobtide.plans.parallel import run_concurrently
from jobtide.sources.appended import AppendOnlyTable
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import Tables

TARGET_BYTES = 128 * 1024 * 1024
# Maximum number of file paths collected to the driver in one compaction pass.
MAX_FILES = 5_000_000

_FILE_PATH_EXPR = "_metadata.file_path AS file"


def compact_store(tables: Tables, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact both raw tables; return their `files_before` and `files_after` per extract date."""
    names = [CATALOG_TABLE, LOG_TABLE]
    jobs = [partial(compact, tables.appended(name), target_bytes) for name in names]
    return union_with_label(
        "table_name",
        dict(zip(names, run_concurrently(tables.spark, jobs), strict=True)),
    )


def compact(table: AppendOnlyTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact until each date has at most one file below a quarter of the target size.

    The data is unchanged. Larger files and already compacted dates are not rewritten. Merged
    output is smaller than its input files, so several passes may be needed. No file is deleted:
    the table's manifest lists those that a retention policy may remove.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    initial_stats = current_stats = _count_rows_by_file_and_date(table)
    while True:
        bins = materialize(_assign_bins(current_stats, target_bytes))
        input_files = [
            uri
            for (uri,) in collect_bounded(bins[["file"]].distinct(), "files", MAX_FILES)
        ]
        if not input_files:
            break
        df = table.select(
            *StructType.fromDDL(table.schema).names, _FILE_PATH_EXPR, only=input_files
        )
        binned = lookup_join(df, bins, ["file", "extract_date"], spread_by=["id"])
        table.supersede(input_files, binned.drop("file"))
        current_stats = _count_rows_by_file_and_date(table)

    snapshots = {"files_before": initial_stats, "files_after": current_stats}
    file_counts = (
        F.count_if(F.col("moment") == label).alias(label) for label in snapshots
    )
    return (
        union_with_label("moment", snapshots).groupBy("extract_date").agg(*file_counts)
    )


def _count_rows_by_file_and_date(table: AppendOnlyTable) -> DataFrame:
    """Return the row `count` per file and extract date, along with the file size."""
    df = table.select(_FILE_PATH_EXPR, "_metadata.file_size AS size", "extract_date")
    return materialize(df.groupBy(df.columns).count())


def _assign_bins(file_stats: DataFrame, target_bytes: int) -> DataFrame:
    """Assign a `bin` to each (file, extract date) pair that needs compaction.

    Large dates are split into multiple bins, so they are rewritten by multiple tasks.
    """
    file_window = Window.partitionBy("file")
    date_window = Window.partitionBy("extract_date")
    prorated_bytes = F.col("size") * F.col("count") / F.sum("count").over(file_window)
    byte_offset = F.sum("share").over(date_window.orderBy("file")) - F.col("share")
    return (
        file_stats.filter(4 * F.col("size") < target_bytes)
        .withColumn("crowded", F.count("*").over(date_window) > 1)
        .withColumns(
            {"chosen": F.max("crowded").over(file_window), "share": prorated_bytes}
        )
        .filter("chosen")
        .select(
            "file", "extract_date", F.floor(byte_offset / target_bytes).alias("bin")
        )
    )
