"""Bin packing of document pieces into training sequences of nearly equal length."""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.llm.frames import struct_excluding
from jobtide.llm.texts import run_offsets
from jobtide.operators.batches import Batches, map_batches, rebatch

# Target number of pieces per lane (hash bucket). Each lane is packed independently.
PIECES_PER_LANE = 2048

_PIECES_AT_ONCE = 2 * PIECES_PER_LANE
_SEQUENCES_PER_LANE = 2**32


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    expected_pieces: int | None = None,
    key: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing sequences contiguously from 0.

    A piece's `length` must be between 1 and `capacity`, and no sequence exceeds `capacity`.
    Sequence ids are unique but not consecutive. Passing `expected_pieces` avoids a count job; an
    estimate is enough, since each task holds a bounded number of pieces in memory regardless.

    Pieces are bucketed by a hash of `key` and `length`; null and duplicate keys are allowed.
    Existing output columns are replaced; all rows and other columns are preserved.
    """
    num_buckets = math.ceil(max(expected_pieces or pieces.count(), 1) / PIECES_PER_LANE)
    piece_hash = F.xxhash64(*key, "length")
    bucketed_df = pieces.select(
        F.pmod(piece_hash, F.lit(num_buckets)).alias("lane"),
        piece_hash.alias("draw"),
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        struct_excluding(pieces, "sequence_id", "offset").alias("piece"),
    )

    def pack_partition(batches: Batches) -> Batches:
        next_id = 0
        for batch in rebatch(batches, _PIECES_AT_ONCE, "lane"):
            lengths = batch["length"].to_numpy()
            if lengths.min() < 1 or lengths.max() > capacity:
                raise ValueError(f"the length of a piece must be from 1 to {capacity}")
            window = assign_windows(lengths, capacity)
            first_id = max(next_id, batch["lane"][0].as_py() * _SEQUENCES_PER_LANE)
            next_id = first_id + window.max() + 1
            assignments = {
                "sequence_id": first_id + window,
                "offset": _offsets_within_windows(window, lengths),
            }
            yield pa.record_batch({"piece": batch["piece"], **assignments})

    new_fields = StructType.fromDDL("sequence_id long, offset long")
    sorted_df = bucketed_df.repartition("lane").sortWithinPartitions("lane", "draw")
    packed_df = map_batches(
        sorted_df,
        pack_partition,
        StructType([bucketed_df.schema["piece"], *new_fields]),
    )
    return packed_df.select("piece.*", *new_fields.names)


def build_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with token `ids` and piece `lengths`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n")
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("n") == 1, F.col("n")).otherwise(capacity).cast("int")
    )
    padded_ids = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based window index for each piece. Full-length pieces get their own window.

    Shorter pieces are balanced across the fewest windows that could hold them. While any window
    exceeds `capacity`, enough windows are added to hold the overflow and the pieces are rebalanced.
    """
    is_short = lengths < capacity
    window = np.empty(len(lengths), np.int64)
    num_windows, overflow = 0, lengths[is_short].sum()
    while overflow:
        num_windows += math.ceil(overflow / capacity)
        window[is_short] = largest_differencing(lengths[is_short].tolist(), num_windows)
        overflow = np.maximum(
            np.bincount(window[is_short], lengths[is_short]) - capacity, 0
        ).sum()
    window[~is_short] = num_windows + np.arange(np.count_nonzero(~is_short))
    return np.unique(window, return_inverse=True)[1]


def largest_differencing(lengths: list[int], num_windows: int) -> np.ndarray:
    """Partition lengths into windows with nearly equal totals (Karmarkar and Karp, 1982).

    Each length starts as its own partial partition. The two partitions with the largest difference
    between maximum and minimum window totals are merged by pairing the largest windows of one with
    the smallest of the other, until one partition remains. Each partition is a min-heap of its
    non-empty windows, stored as (total, representative item).
    """
    parents = np.arange(len(lengths))
    partitions = [
        (-length, item, length, [(length, item)]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_total, larger = heapq.heappop(partitions)
        _, _, other_max_total, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        num_empty = num_windows - len(larger)
        merged = smaller[:num_empty]
        for total, item in smaller[num_empty:]:
            other_total, other_item = heapq.heappop(larger)
            parents[item] = other_item
            merged.append((total + other_total, other_item))
        for entry in merged:
            heapq.heappush(larger, entry)
        max_total = max(max_total, other_max_total, max(merged)[0])
        min_total = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, partition_id, max_total, larger)
        )

    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _offsets_within_windows(window: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(window, kind="stable")
    starts = np.empty_like(lengths)
    starts[order] = run_offsets(lengths[order])[:-1]
    return starts - run_offsets(np.bincount(window, lengths))[window]
