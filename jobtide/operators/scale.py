"""Shared DataFrame helpers for handling large and skewed data safely."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from jobtide.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
# Number of salt values used to spread the rows of a hot key.
SALTS = 1024
# Maximum number of settings or result rows that a job collects to the driver.
SETTINGS_ROWS = 100_000

_FIELD_BYTES = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each one's name in the leading column `label`."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def collect_bounded(df: DataFrame, what: str, bound: int = SETTINGS_ROWS) -> list[Row]:
    """Collect a small control table to the driver; raise ValueError if it exceeds `bound` rows."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} {what}")
    return rows


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast threshold. Runs one Spark job."""
    column_sizes = (
        F.coalesce(F.octet_length(df[c].cast("string")), F.lit(0)) for c in df.columns
    )
    total_bytes = df.agg(
        F.sum(sum(size + _FIELD_BYTES for size in column_sizes))
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    spread_by: list[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup is broadcast if it is small enough. Otherwise `df` is salted by `spread_by`, which
    should vary within a key, and each lookup row is replicated only to the salts used by its key.
    In that case `df` is computed twice, so materialize it first if it is expensive.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)))
    salted_lookup = salted.select(*key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [*key, "salt"], how).drop("salt")


def prefilter_by_batch_keys(
    large_df: DataFrame, batch: DataFrame, key: list[str]
) -> DataFrame:
    """Prefilter a large table to a batch's join keys, if they are small enough to broadcast.

    Unmatched rows are dropped map-side, so joining a small batch never shuffles the full history.
    If the keys are too large to broadcast, the table is returned unfiltered.
    """
    keys = batch.select(key)
    return (
        large_df.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else large_df
    )


def semi_join_batch(large_df: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Keep only rows whose key is in the batch. Small key sets are broadcast to avoid a shuffle."""
    keys = batch.select(key)
    filter_keys = F.broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    return large_df.join(filter_keys, key, "left_semi")


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `row_no`.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most
    `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    top_rows = df.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)
    return top_rows.withColumn("row_no", F.col("row_no").cast("long"))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_n_per_key(df, key, order_by, 1).drop("row_no")


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows without a full sort, numbered from 1 in a leading `row_no`."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")
