"""Detect groups from the same employer with near-duplicate descriptions.

Similarity is the Jaccard index over the three-word shingles of the full descriptions. MinHash
locality-sensitive hashing (LSH) selects candidate pairs that match on an entire band, and only
those are compared exactly. A band match requires high overlap, so postings that merely share
boilerplate paragraphs rarely become candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import evaluate_once
from jobtide.functions.text import word_count
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.scale import first_per_key, lookup_join
from jobtide.sources.scratch import materialize

# Each LSH bucket is compared in slices of about this many texts. No text is dropped.
TEXTS_PER_SLICE = 256
# LSH false negative rate for a pair exactly at the threshold. It falls quickly above that.
MISS_RATE = 0.001

# Minimum probability that a pair at the threshold matches on a given band. Lower values mean
# longer bands, and more of them.
_BAND_AGREEMENT = 0.15
_LONGEST_BAND = 32
_EMPLOYER = ["source", "search_country", "normalized_company_name"]


def near_duplicate_groups(postings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return same-employer group pairs with similarity >= `threshold`, smaller id first."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = fingerprint(postings).select(
        "id", GROUP, *_EMPLOYER, "normalized_description"
    )
    # Identify each group by the id of its first posting, which is cheaper to shuffle.
    shingle_sets = materialize(
        first_per_key(texts, [GROUP], ["id"])
        .filter(F.col("normalized_company_name") != "")
        .filter(word_count("normalized_description") >= 3)
        .withColumn("employer", F.xxhash64(*_EMPLOYER))
        .withColumn("words", F.split("normalized_description", " "))
        .withColumn("shingles", _shingles(F.col("employer"), F.col("words")))
        .select("id", GROUP, "shingles")
    )

    candidates = (
        candidate_pairs(shingle_sets, threshold)
        .join(shingle_sets.toDF("a", "one_group", "one_set"), "a")
        .join(shingle_sets.toDF("b", "other_group", "other_set"), "b")
    )
    overlaps = candidates.select(
        F.least("one_group", "other_group").alias("group_a"),
        F.greatest("one_group", "other_group").alias("group_b"),
        (F.size("one_set") + F.size("other_set")).alias("both"),
        evaluate_once(F.size(F.array_intersect("one_set", "other_set"))).alias(
            "common"
        ),
    )
    similarity = F.col("common") / (F.col("both") - F.col("common"))
    pairs = overlaps.select("group_a", "group_b", similarity.alias("similarity"))
    return pairs.filter(F.col("similarity") >= threshold)


def candidate_pairs(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct id pairs (`a`, `b`) whose `shingles` share an LSH bucket."""
    hashed = materialize(
        shingle_sets.select("id", _buckets("shingles", threshold).alias("buckets"))
    )
    members = hashed.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    members = lookup_join(
        members, shared_buckets, ["bucket"], spread_by=["id"], how="inner"
    )
    num_slices = F.ceil(F.col("count") / TEXTS_PER_SLICE)

    def build_join_side(id_alias: str, slice_id: Column) -> DataFrame:
        return members.select(
            "bucket", slice_id.alias("slice"), F.col("id").alias(id_alias)
        )

    salted = build_join_side("a", F.pmod(F.xxhash64("id"), num_slices))
    replicated = build_join_side("b", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    pairs = salted.join(replicated, ["bucket", "slice"]).filter(F.col("a") < F.col("b"))
    return pairs.select("a", "b").distinct()


def _shingles(employer: Column, words: Column) -> Column:
    """Return 64-bit hashes of the distinct shingles, scoped to the employer."""
    offsets = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(
        offsets, lambda i: F.xxhash64(employer, *(words[i + n] for n in range(3)))
    )
    return F.array_distinct(hashes)


def _buckets(shingles_col: str, threshold: float) -> Column:
    """Return one LSH bucket hash per band of a shingle set's MinHash signature."""
    band_size = max(
        (n for n in range(1, _LONGEST_BAND) if threshold**n >= _BAND_AGREEMENT),
        default=1,
    )
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(max(1 - threshold**band_size, MISS_RATE))
    )
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands * band_size, 1), dtype=np.uint64
        )
        | 1
    )

    def hash_bands(hashes: np.ndarray) -> np.ndarray:
        chunks = np.split(hashes.view(np.uint64), range(1024, len(hashes), 1024))
        signature = np.min([(multipliers * chunk).min(1) for chunk in chunks], 0)
        return signature.reshape(num_bands, band_size).sum(1).view(np.int64)

    @F.arrow_udf("array<bigint>")
    def assign_buckets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hash_bands(row.values.to_numpy()) for row in batch], pa.list_(pa.int64())
        )

    return assign_buckets(shingles_col)
