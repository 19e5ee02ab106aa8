"""The raw archive: JSON lines partitioned by `country=/search_role=/date=`.

Each partition is one logical *file*, regardless of how many part files it contains. Line order
matters because the catalog keeps the first version of each posting.
"""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.operators.scale import lookup_join
from jobtide.schemas import ARCHIVE_FILE_KEY
from jobtide.sources import files
from jobtide.sources.tables import create_literal_df

_STORAGE_SCHEMA = "value string, country string, search_role string, date date"
_SPLIT_KEY = ["part", "chunk", "part_name", "split_start"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_LINES_SCHEMA = """
    search_country string, search_role string, extract_date date,
    position struct<part: int, chunk: int, part_name: string, split_start: bigint, row: bigint>,
    line_text string
"""


class ArchiveFile(NamedTuple):
    """Partition key identifying the results of one search on one date."""

    search_country: str
    search_role: str
    extract_date: dt.date


@dataclass(frozen=True)
class Archive:
    """The raw archive for a single source."""

    spark: SparkSession
    root: str

    def write(self, df: DataFrame, order_by: list[str], lines: Column) -> None:
        """Overwrite only the partitions present in `df`.

        Each row contributes its `lines` array to its archive file. Range partitioning splits a
        large file into part files that are written in parallel and numbered in `order_by` order.
        """
        sort_cols = [*ARCHIVE_FILE_KEY, *order_by]
        (
            df.repartitionByRange(*sort_cols)
            .select(*sort_cols, F.posexplode(lines).alias("line_index", "value"))
            .sortWithinPartitions(*sort_cols, "line_index")
            .select(
                "value",
                F.col("search_country").alias("country"),
                "search_role",
                F.col("extract_date").alias("date"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("country", "search_role", "date")
            .text(self.root)
        )

    def restore(self, archive_lines_df: DataFrame) -> None:
        """Restore the archive from a table of numbered lines."""
        self.write(archive_lines_df, ["line_id"], F.array("line_text"))

    def files(self, dates: Iterable[dt.date] | None = None) -> set[ArchiveFile]:
        """List the files for `dates` (default: all), including empty ones, without reading data."""
        date_glob = "*" if dates is None else "{" + ",".join(map(str, set(dates))) + "}"
        paths = files.glob_paths(
            self.spark, f"{self.root}/country=*/search_role=*/date={date_glob}"
        )
        return {_parse_partition_path(path) for path in paths}

    def signature(self, file: ArchiveFile) -> str:
        """Return a signature that changes whenever an existing file is rewritten."""
        return files.signature(self.spark, self._folder(file))

    def read(self, archive_files: Iterable[ArchiveFile] | None = None) -> DataFrame:
        """Read lines from only the given files (default: all), skipping any that do not exist.

        Country, role and date come from the partition path. Sorting by `position` restores a
        file's write order. Its values depend on Spark's input splits, so compare them only
        within a single scan, or materialise the lines first.
        """
        if archive_files is None:
            selected = self.files()
        else:
            selected = set(archive_files)
            selected &= self.files(file.extract_date for file in selected)
        if not selected:
            return create_literal_df(self.spark, [], _LINES_SCHEMA)
        reader = self.spark.read.schema(_STORAGE_SCHEMA).options(
            basePath=self.root, lineSep="\n"
        )
        raw_df = reader.text([self._folder(file) for file in sorted(selected)])
        return raw_df.select(
            F.coalesce("country", F.lit("")).alias("search_country"),
            F.coalesce("search_role", F.lit("")).alias("search_role"),
            F.col("date").alias("extract_date"),
            _line_position().alias("position"),
            F.col("value").alias("line_text"),
        )

    def _folder(self, file: ArchiveFile) -> str:
        names = map(files.partition_folder, ("country", "search_role", "date"), file)
        return "/".join([self.root, *names])


def number_lines(df: DataFrame) -> DataFrame:
    """Replace `position` with `line_no`, the 1-based line number within each archive file.

    Lines are numbered within each input split and offset by the row counts of preceding splits,
    so no task has to process a whole file. The input must be the lines as read, unfiltered.

    The input is scanned twice, to count and then to number, without being materialised. Both scans
    must use the same splits even if executors are added or removed, so the session's
    `spark.sql.files.minPartitionNum` is pinned if it is unset.
    """
    spark = df.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    df = df.select("*", "position.*").drop("position")
    join_key = [*ARCHIVE_FILE_KEY, *_SPLIT_KEY]
    file_window = Window.partitionBy(*ARCHIVE_FILE_KEY).orderBy(*_SPLIT_KEY)
    sizes_df = df.groupBy(*join_key).agg(
        F.count("*").alias("size"), F.min("row").alias("first_row")
    )
    offset = F.sum("size").over(file_window) - F.col("size") - F.col("first_row") + 1
    joined_df = lookup_join(
        df, sizes_df.select(*join_key, offset.alias("shift")), join_key, ["row"]
    )
    numbered_df = joined_df.withColumn("line_no", F.col("row") + F.col("shift"))
    return numbered_df.drop(*_SPLIT_KEY, "row", "shift")


def _line_position() -> Column:
    """Build the sort key that orders lines within an archive file.

    Spark names part files `part-<task>-<uuid>.c<chunk>.txt`. For other names both numbers are 0.
    """
    file_name = F.col("_metadata.file_name")

    def extract_number(pattern: str) -> Column:
        return F.concat(F.lit("0"), F.regexp_extract(file_name, pattern, 1)).try_cast(
            "int"
        )

    return F.struct(
        extract_number(r"^part-(\d+)").alias("part"),
        extract_number(r"^.*c(\d+)\.txt").alias("chunk"),
        file_name.alias("part_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"),
    )


def _parse_partition_path(path: str) -> ArchiveFile:
    values = (unquote(name.partition("=")[2]) for name in path.split("/")[-3:])
    country, role, date_str = (
        "" if value == files.EMPTY_PARTITION else value for value in values
    )
    return ArchiveFile(country, role, dt.date.fromisoformat(date_str))
