"""The input tables: one `<name>.parquet` file or folder each, read with its declared schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide import schemas
from jobtide.sources import files
from jobtide.sources.appended import AppendOnlyTable


@dataclass(frozen=True)
class Tables:
    """A folder of input tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def appended(self, name: str) -> AppendOnlyTable:
        """Return an `AppendOnlyTable` for file-level access to a table."""
        return AppendOnlyTable(
            self.spark, self.folder, name, schemas.TABLE_SCHEMAS[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.appended(name).select(
            *_parse_schema(schemas.TABLE_SCHEMAS[name]).names
        )

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.path(name)):
            return create_literal_df(self.spark, [], schemas.TABLE_SCHEMAS[name])
        return self[name]

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning if needed for CPU-heavy work such as text normalisation."""
        return repartition_for_parallelism(self[name], self.path(name))

    @property
    def postings(self) -> DataFrame:
        """The posting catalog, repartitioned if needed for text processing."""
        return self.spread("job_postings")

    @property
    def observations(self) -> DataFrame:
        """The observation log."""
        return self["job_posting_observations"]

    @property
    def dictionary(self) -> DataFrame:
        """The active skill dictionary."""
        return self["skill_dictionary"]

    @property
    def labels(self) -> DataFrame:
        """The display labels used in reports."""
        return self["display_labels"]


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, keeping its column order even for partitioned data."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*_parse_schema(schema).names)
    )


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if it comes from a single file with too few row groups to keep cores busy.

    Otherwise, return it unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_row_groups = files.count_row_groups(spark, path)
    if num_row_groups is not None and 2 * num_row_groups <= parallelism:
        return df.repartition(parallelism, f"`{df.columns[0]}`")
    return df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local settings or arguments, using Arrow to avoid Python workers."""
    struct = _parse_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
