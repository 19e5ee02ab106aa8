"""Parquet output tables. Each table supports only one writer at a time."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.scale import first_per_key, semi_join_batch
from jobtide.sources import files
from jobtide.sources.tables import create_literal_df, read_with_schema


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite `<folder>/<name>.parquet` and read it back."""
    path = f"{folder}/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, even_if_empty: Iterable[object] = ()
) -> None:
    """Overwrite the partitions present in `rows`, leaving the others unchanged.

    Partitions whose values are in `even_if_empty` are overwritten even if they receive no rows.
    """
    spark = rows.sparkSession

    def list_part_files(folder: str) -> list[str]:
        return files.glob_paths(spark, f"{folder}/*.parquet")

    folders = (
        f"{path}/{files.partition_folder(partition_col, value)}"
        for value in even_if_empty
    )
    previous_files_by_folder = {folder: list_part_files(folder) for folder in folders}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    for folder, previous_files in previous_files_by_folder.items():
        if list_part_files(folder) == previous_files:
            rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return read_with_schema(spark, path, schema)


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch id.

    Rewriting a batch overwrites it, and readers skip uncommitted batches, so replaying a batch
    after a failure neither loses nor duplicates rows.
    With `by_date`, each batch is also partitioned by extract date to enable partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    by_date: bool = False

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        writer = rows.write
        if self.by_date:
            writer = rows.hint("rebalance", "extract_date").write.partitionBy(
                "extract_date"
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return self.read([batch_id]).drop("batch")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), with their id in the `batch` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = f"{self.schema}, batch int"
        if not batch_ids:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )

    def newest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for logs in which each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:]).drop("batch")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each version stores only changed rows.

    A full snapshot is written every `snapshot_every` versions, so readers never merge more
    than that many versions and older folders can be expired.
    """

    log: BatchLog
    key: list[str]
    snapshot_every: int = 16

    def next_version(self) -> int:
        """Return the version number that follows the latest committed version."""
        return max(self.log.batches(), default=-1) + 1

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `rows`."""
        if version > 0 and version % self.snapshot_every == 0:
            changes_df = rows.withColumn("batch", F.lit(version))
            rows = self._current(
                self._since_snapshot(before=version).unionByName(changes_df)
            )
        self.log.write(version, rows)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._since_snapshot())

    def look_up(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to version `before` for each key in `batch_df`.

        Only rows with matching keys are merged.
        """
        return self._current(
            semi_join_batch(self._since_snapshot(before), batch_df, self.key)
        )

    def _since_snapshot(self, before: int | None = None) -> DataFrame:
        versions = self.log.batches(before)
        snapshot_version = max(
            (v for v in versions if v % self.snapshot_every == 0), default=0
        )
        return self.log.read(
            [version for version in versions if version >= snapshot_version]
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.key, [F.desc("batch")]).drop("batch")
