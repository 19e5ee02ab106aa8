"""Tests for near-duplicate detection against brute-force pairwise edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import near_duplicates
from jobtide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from jobtide.llm.order_minhash import OrderMinHash, is_within_edit_distance
from tests.llm import corpus
from tests.llm.corpus import (
    to_multiset,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)

SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=40)


def classes_by_brute_force(texts):
    word_lists = [text.split() for text in texts]
    shingles = [
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)] for words in word_lists
    ]
    counts = [*map(Counter, shingles)]
    cluster_ids = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            cluster_ids[a] != cluster_ids[b]
            and (counts[a] & counts[b]).total() > 0.7 * max_length
        ):
            if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
                cluster_ids[cluster_ids == max(cluster_ids[[a, b]])] = min(
                    cluster_ids[[a, b]]
                )
    return cluster_ids.tolist()


def make_near_duplicate_clusters():
    """Generate a large cluster with outliers, a chain of edits, and texts sharing only a passage."""
    rng = random.Random(7)
    base = generate_text(1, 100)
    passage = generate_text(2, 70)
    texts = [
        apply_random_edits(base, rng.choice([1, 2, 3, 4, 5, 7]), n) for n in range(60)
    ]
    texts += [f"{passage} {generate_text(100 + n, 30)}" for n in range(40)]
    texts += [apply_random_edits(text, 1, 0) for text in texts[50:70]]
    texts.append(generate_text(3, 80))
    for step in range(15):
        texts.append(apply_random_edits(texts[-1], 2, step))
    return texts + [generate_text(200 + n, 40) for n in range(20)] + [base] * 30


@settings(max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_threshold_is_exact(a, b):
    distance = edit_distance(a, b)
    assert is_within_edit_distance(np.array(a), np.array(b), distance)
    assert not is_within_edit_distance(np.array(a), np.array(b), distance - 1)


def test_edit_distance_band_widens_for_large_shift():
    a, b = np.arange(1, 3001), np.arange(301, 3301)
    assert is_within_edit_distance(a, b, 600) and not is_within_edit_distance(a, b, 599)


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    phrase = generate_text(3, 10)
    texts = [
        f"{first} {second}",
        apply_random_edits(f"{first} {second}", 2, 1),
        f"{second} {first}",
    ]
    texts += [f"{phrase} " * 3, f"{phrase} " * 30]
    *_, sketches = OrderMinHash(sketches=400).sign([text.encode() for text in texts])
    base, edited, swapped, few_repeats, many_repeats = sketches
    assert (base == edited).mean() > 0.7 > 0.2 > (base == swapped).mean()
    assert (few_repeats == many_repeats).mean() < 0.01


@pytest.mark.parametrize("texts_per_block", [256, 4])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, texts_per_block
):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", texts_per_block)
    texts = make_near_duplicate_clusters()
    actual = sorted(
        cluster_near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    )
    expected = classes_by_brute_force(texts)
    assert [tuple(row) for row in actual] == [
        (n, cluster_id, expected.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(expected)
    ]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    cases = [
        *[(1, text, 1)] * 2,
        (None, text.upper().replace(" ", "\n"), 1),
        *[(2, None, 2), (3, "", 2), (4, " \t", 2)],
        *[(5, "two words", 5), (6, "Two  words", 5), (7, "two other words", 7)],
        *[
            (8, long_text, 8),
            (9, apply_random_edits(long_text, 300, 1), 8),
            (10, long_text[: len(long_text) // 2], 10),
        ],
        *[(7, generate_text(3, 60), 7), (None, generate_text(4, 60), None)],
    ]
    input_df = corpus.with_colliding_columns(
        documents(spark, [c[:2] for c in cases]), "class_id", "kept"
    )
    actual = cluster_near_duplicates(input_df).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        case[::2] for case in cases
    )

    deduplicated_df = drop_near_duplicates(input_df)
    expected = Counter([1, 2, 5, 7, 7, 8, 10, None])
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(row.doc_id for row in actual if row.kept) == expected
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_hot_key_is_deduplicated_without_collapsing_to_one_partition(spark):
    input_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same text' AS text"
    )
    actual = (
        cluster_near_duplicates(input_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert to_multiset(row[:4] for row in actual) == {
        (7, 7, 4000, True): 1,
        (7, 7, 4000, False): 3999,
    }
    assert len({row.task for row in actual}) > 1
