"""Run NumPy and Arrow code over the batches of a partition in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.sources.scratch import ship_package

Batches = Iterator[pa.RecordBatch]

# Keep batches small: each has several copies outside the JVM heap, where executor memory is tight.
BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small batch size if none is configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `function` with `mapInArrow`, making this package available on the executors."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_records(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: StructType | str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Stream each partition through a sequential algorithm that takes and yields tuples."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        results = iter(function(records(batches)))
        while output_rows := list(islice(results, batch_rows)):
            yield pa.record_batch(
                list(zip(*output_rows, strict=True)), schema=arrow_schema
            )

    return map_batches(rows, process_partition, spark_schema)


def records(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples of Python values."""
    for batch in batches:
        yield from zip(*map(_to_python_list, batch.columns), strict=True)


def rebatch(batches: Batches, max_rows: int, key: str | None = None) -> Batches:
    """Regroup rows into batches of up to `max_rows`, also split where an integer `key` changes."""
    buffer: list[pa.RecordBatch] = []
    remaining_capacity = max_rows
    for batch in batches:
        for run in _split_on_key_change(batch, key) if key else [batch]:
            if key and buffer and buffer[0][key][0] != run[key][0]:
                yield pa.concat_batches(buffer)
                buffer, remaining_capacity = [], max_rows
            while len(run) >= remaining_capacity:
                yield pa.concat_batches([*buffer, run[:remaining_capacity]])
                run = run[remaining_capacity:]
                buffer = []
                remaining_capacity = max_rows
            if len(run):
                buffer.append(run)
                remaining_capacity -= len(run)
    if buffer:
        yield pa.concat_batches(buffer)


def _split_on_key_change(batch: pa.RecordBatch, key: str) -> list[pa.RecordBatch]:
    splits = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
    bounds = zip([0, *splits], [*splits, len(batch)], strict=True)
    return [batch[start:end] for start, end in bounds if end > start]


def _to_python_list(column: pa.Array) -> list:
    """Convert to a list, via NumPy if safe: it is much faster but turns numeric nulls into NaN."""
    if (
        column.null_count
        or pa.types.is_nested(column.type)
        or pa.types.is_temporal(column.type)
    ):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
