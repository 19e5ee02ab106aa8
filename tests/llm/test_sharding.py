"""Tests for shard assignment and best-fit bin packing."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.llm import sharding
from jobtide.llm.best_fit import BestFitPacker, best_fit_decreasing
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents


def assign(spark, rows, **shard_options):
    """Assign rows to shards, check the invariants and return the sorted shard sizes."""
    input_df = corpus.with_colliding_columns(
        documents(spark, rows), "shard", "slot", "size"
    )
    actual = sharding.assign_shards(
        input_df, F.length("text"), F.col("text"), **shard_options
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    corpus.assert_colliding_columns_preserved(actual)
    assert len({(row.text, row.shard) for row in actual}) == len(
        {text for _, text in rows}
    )

    shards = defaultdict(list)
    for row in actual:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return sorted(
        sum(len(row.text or "") for row in shard_rows) for shard_rows in shards.values()
    )


def make_varied_rows():
    rng = random.Random(6)
    rows = [(n, str(n % 2500).ljust(rng.choice([5, 40, 300]))) for n in range(3000)]
    return rows + [(None, "a"), (None, None), (1, None), (2, ""), *rows[:3]]


@given(st.lists(st.integers(0, 25), max_size=120))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    sizes.sort(reverse=True)
    free_space, expected = [], []
    for size in sizes:
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        expected.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [20] * (not candidates)
        free_space[expected[-1]] -= size
    assert best_fit_decreasing(sizes, 20) == expected


def test_packer_tree_stays_balanced():
    packer = BestFitPacker(10_000)
    for size in range(9999, 5000, -1):
        packer.place(size)
    assert packer._tree.height <= 1.45 * math.log2(packer.bins)


def test_fixed_shard_count_produces_balanced_shards(spark):
    sizes = assign(spark, make_varied_rows(), shards=8)
    assert len(sizes) == 8 and sizes[-1] - sizes[0] <= 300


def test_hot_key_gets_dedicated_shard_and_others_stay_balanced(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARCELS", 1024)
    rows = (
        make_varied_rows()
        + [(n, "hot " * 30) for n in range(3000, 4500)]
        + [(0, "x" * 150_000)]
    )
    *other_sizes, long_doc_size, hot_key_size = assign(spark, rows, shards=8)
    assert (long_doc_size, hot_key_size) == (150_000, 180_000)
    assert len(other_sizes) == 6 and other_sizes[-1] < 1.1 * other_sizes[0]


def test_respects_capacity_with_near_minimal_shard_count(spark):
    sizes = assign(spark, make_varied_rows(), capacity=10_000)
    assert sizes[-1] <= 10_000 and len(sizes) <= math.ceil(sum(sizes) / 10_000) + 1


def test_writes_in_slot_order_with_fewer_groups_than_shards(spark, tmp_path):
    input_df = documents(spark, [(n, "ab"[n % 2]) for n in range(50)])
    assigned_df = sharding.assign_shards(input_df, F.lit(1), F.col("text"), shards=8)
    sharding.write_shards(assigned_df, str(tmp_path / "out"))
    for shard in (0, 1):
        assert pq.read_table(tmp_path / f"out/shard={shard}")["slot"].to_pylist() == [
            *range(25)
        ]
    with pytest.raises(ValueError):
        sharding.assign_shards(input_df, F.lit(1), F.col("text"))
