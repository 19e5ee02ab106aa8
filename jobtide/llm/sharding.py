"""Size-based sharding that keeps all rows of a group in the same shard.

Best-fit decreasing bin packing runs in two stages. Tasks first pack groups into bundles (the
`parcel` column), each a small fraction of a shard. The driver then packs the bundles into shards.
The number of bundles is bounded regardless of the row count.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.best_fit import BestFitPacker, best_fit_decreasing, find_min_capacity
from jobtide.llm.frames import unique_column_name
from jobtide.operators.batches import map_records
from jobtide.operators.scale import SALTS, collect_bounded
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import create_literal_df

# Target number of bundles. With more shards than this, the target is one bundle per shard.
PARCELS = 4096
MAX_SHARDS = 1_000_000
GROUPS_PER_LANE = 512
MAX_LANES = 4096


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    With `capacity`, rows are packed into few shards of at most that size. With `shards`, the
    smallest capacity that fits that shard count is used, so shard sizes are balanced. Rows with the
    same `group` share a shard and have consecutive slots. A group that exceeds the capacity gets
    its own shard, and some shards are empty if there are fewer groups than shards.

    Null sizes count as 0, and null group values form one group. Duplicate rows and rows with null
    ids each get their own slot. Other columns are preserved; existing `shard` and `slot` columns
    are overwritten.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    # Salt the groups so that no single task has to count or number all rows of a large group.
    group_key, salt, shard, first_slot = (
        unique_column_name(df, name)
        for name in ("group_key", "salt", "to_shard", "first_slot")
    )
    salted = df.withColumns(
        {
            group_key: F.xxhash64(group),
            salt: F.pmod(F.xxhash64(id_column), F.lit(SALTS)),
        }
    )
    parts = salted.groupBy(group_key, salt).agg(
        F.count("*"), F.coalesce(F.sum(size), F.lit(0))
    )
    parts = materialize(parts.toDF("group_key", "salt", "n_rows", "size"))

    assignments = _assign_parts_to_shards(parts, shards, capacity).toDF(
        group_key, salt, shard, first_slot
    )
    row_offset = (
        F.row_number().over(Window.partitionBy(group_key, salt).orderBy(id_column)) - 1
    )
    return (
        salted.join(assignments, [group_key, salt])
        .withColumns({"shard": F.col(shard), "slot": F.col(first_slot) + row_offset})
        .drop(group_key, salt, shard, first_slot)
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard (`shard=<n>`), with rows sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_parts_to_shards(
    parts: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return the `shard` and `first_slot` for each salted part of a group."""
    n_parts, total_size = parts.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    shard_size = capacity or max(total_size // shards, 1)
    expected_shards = shards or max(math.ceil(total_size / capacity), 1)
    if expected_shards > MAX_SHARDS:
        raise ValueError(f"these rows need more than {MAX_SHARDS} shards")
    bundle_size = max(shard_size // max(PARCELS // expected_shards, 1), 1)
    n_lanes = min(math.ceil(max(n_parts, 1) / GROUPS_PER_LANE), MAX_LANES)
    bundled = materialize(_pack_into_bundles(parts, bundle_size, n_lanes))

    # In each lane, all bundles but one are more than half full.
    max_bundles = 2 * math.ceil(total_size / bundle_size) + n_lanes
    bundle_totals = bundled.groupBy("lane", "parcel").agg(
        F.sum("size"), F.sum("n_rows")
    )
    bundles = sorted(collect_bounded(bundle_totals, "parcels", max_bundles))
    sizes = [size for _, _, size, _ in bundles]
    shard_ids = best_fit_decreasing(sizes, capacity or find_min_capacity(sizes, shards))

    plan, row_counts = [], Counter()
    for (lane, bundle, _, n_rows), shard in zip(bundles, shard_ids, strict=True):
        plan.append((lane, bundle, shard, row_counts[shard]))
        row_counts[shard] += n_rows
    plan = create_literal_df(
        parts.sparkSession, plan, "lane long, parcel long, shard int, base long"
    )
    return bundled.join(F.broadcast(plan), ["lane", "parcel"]).select(
        "group_key",
        "salt",
        "shard",
        (F.col("base") + F.col("rows_before")).alias("first_slot"),
    )


def _pack_into_bundles(parts: DataFrame, bundle_size: int, n_lanes: int) -> DataFrame:
    """Pack the groups of each hash bucket (`lane`) into bundles, largest first.

    Groups are streamed, so only bundle state is held in memory.
    """

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lane, lane_rows in groupby(rows, itemgetter(0)):
            packer = BestFitPacker(bundle_size)
            row_counts = Counter()
            for (group_size, group_key), group_rows in groupby(
                lane_rows, itemgetter(1, 2)
            ):
                bundle = packer.place(group_size)
                for *_, salt, n_rows, size in group_rows:
                    yield group_key, salt, n_rows, size, lane, bundle, row_counts[
                        bundle
                    ]
                    row_counts[bundle] += n_rows

    sorted_parts = (
        parts.withColumn("lane", F.pmod("group_key", F.lit(n_lanes)))
        .repartition("lane")
        .withColumn(
            "group_size", F.sum("size").over(Window.partitionBy("lane", "group_key"))
        )
        .sortWithinPartitions("lane", F.desc("group_size"), "group_key", "salt")
        .select("lane", "group_size", "group_key", "salt", "n_rows", "size")
    )
    return map_records(
        sorted_parts,
        pack_partition,
        "group_key long, salt long, n_rows long, size long, lane long, parcel long,"
        " rows_before long",
    )
