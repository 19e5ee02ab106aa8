"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobtide.functions.keys import any_of

# Values in the same histogram bucket differ by at most about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_quantiles(
    df: DataFrame,
    group_columns: list[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles per group, interpolated at position probability * (n - 1).

    A logarithmic histogram locates the buckets containing the target positions, and only the
    distinct values in those buckets are sorted. `df` is read twice. Null values are ignored.
    """
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_values = (
        df.select(
            F.struct(*group_columns).alias("key"),
            F.col(value_column).cast("double").alias("value"),
        )
        .dropna(subset="value")
        .withColumn("bucket", bucket)
    )

    def contains_position(position: Column) -> Column:
        return (F.col("start") <= position) & (
            position < F.col("start") + F.col("count")
        )

    def start_offset(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - F.col("count")

    positions = {
        name: probability * (F.col("n") - 1)
        for name, probability in probabilities.items()
    }
    key_window = Window.partitionBy("key")
    histogram = bucketed_values.groupBy("key", "bucket").count()
    target_buckets = histogram.withColumns(
        {
            "start": start_offset(key_window.orderBy("bucket")),
            "n": F.sum("count").over(key_window),
        }
    ).filter(
        any_of(
            contains_position(F.floor(p)) | contains_position(F.ceil(p))
            for p in positions.values()
        )
    )

    bucket_window = Window.partitionBy("key", "bucket").orderBy("value")
    ranked_values = (
        bucketed_values.groupBy("key", "bucket", "value")
        .count()
        .join(target_buckets.drop("count"), ["key", "bucket"])
        .withColumn("start", F.col("start") + start_offset(bucket_window))
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_position(round_fn(position)), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = ranked_values.groupBy("key").agg(
        *(interpolate(p).alias(name) for name, p in positions.items())
    )
    return quantiles.select("key.*", *probabilities)
