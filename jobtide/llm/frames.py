"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.llm.texts import blocks
from jobtide.operators.batches import prepare_workers
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import repartition_for_parallelism

ROW_KEY = ["id_key", "text_key"]

# A key is hot if its row count exceeds 1 / SLICES_PER_PARTITION of an average shuffle partition.
SLICES_PER_PARTITION = 16


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory without enforcing a schema."""
    path = f"{directory}/{name}.parquet"
    return repartition_for_parallelism(spark.read.parquet(path), path)


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the `ROW_KEY` columns, which identify documents even with null or duplicate ids."""
    numeric_id = F.col(id_column).cast("string").try_cast("long")
    return [
        F.coalesce(numeric_id, F.xxhash64(id_column)).alias("id_key"),
        F.xxhash64(text_column).alias("text_key"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def struct_excluding(df: DataFrame, *names: str) -> Column:
    """Pack all columns except `names` into a struct to avoid column name collisions."""
    escaped_names = (name.replace("`", "``") for name in df.drop(*names).columns)
    return F.struct(*(f"`{name}`" for name in escaped_names))


def with_batch_results(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[list[bytes]], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to blocks of texts and add its results as columns.

    Existing columns with the same names are replaced. Only the text column is sent to Python, in
    Arrow batches, and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch([*batch_fn(block)], arrow_schema) for block in blocks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its results.
    batch_udf = F.arrow_udf(process_batch, result_schema).asNondeterministic()
    result_column = unique_column_name(df, "results")
    return (
        df.withColumn(result_column, batch_udf(utf8_bytes(text_column)))
        .withColumns({name: F.col(result_column)[name] for name in result_schema.names})
        .drop(result_column)
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return the skewed keys and the number of `slices` to split each one into.

    `min_rows` is the approximate minimum slice size. There are fewer than `SLICES_PER_PARTITION`
    hot keys per shuffle partition, as their row fractions sum to at most 1, so the result is safe
    to broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(df.groupBy(key).count())
    target_rows = key_counts.agg(F.sum("count")).scalar() / (
        SLICES_PER_PARTITION * num_partitions
    )
    slices = F.ceil(F.col("count") / F.greatest(target_rows, F.lit(min_rows)))
    return F.broadcast(
        key_counts.select(key, slices.alias("slices")).where(F.col("slices") > 1)
    )
