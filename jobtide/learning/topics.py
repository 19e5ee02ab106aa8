"""Cluster job descriptions to find specialisations within the searched roles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import week_start
from jobtide.learning.vectors import extract_group_terms, build_unit_vectors
from jobtide.operators.batches import Batches, map_batches
from jobtide.operators.groups import GROUP
from jobtide.operators.scale import lookup_join, top_n_per_key
from jobtide.operators.sightings import join_observations
from jobtide.schemas import POSTING_KEY
from jobtide.sources.scratch import materialize

# Terms are hashed into this many features, so the centroids have a fixed size.
_NUM_FEATURES = 2**18
# Fixed-point scale for weights. Integer sums do not depend on the summation order.
_PRECISION = 2**20
_NUM_INIT_CANDIDATES = 256
_WORDS_PER_LABEL = 4


def assign_topics(
    fingerprinted: DataFrame, topics: int = 8, iterations: int = 6
) -> DataFrame:
    """Assign a topic number and a label of top terms to each group with at least one term.

    Runs spherical k-means over the full vocabulary. Uniform weights would mostly cluster by
    language and boilerplate, so terms are weighted by how much their usage differs between roles.
    Initial centroids are derived from hashes of the group ids, and no step depends on partitioning.
    """
    groups = materialize(extract_group_terms(fingerprinted))
    weighted = build_unit_vectors(groups, GROUP, _compute_word_weights(groups))
    weighted = materialize(
        weighted.withColumn("weight", F.ceil(F.col("weight") * _PRECISION))
    )
    entry = F.struct(
        F.pmod(F.xxhash64("term"), F.lit(_NUM_FEATURES)).alias("feature"), "weight"
    )
    vectors = materialize(
        weighted.groupBy(GROUP).agg(F.collect_list(entry).alias("entries"))
    )

    centroids = _init_centroids(vectors, topics)
    for _ in range(iterations):
        centroids = _update_centroids(centroids, vectors)

    def assign_clusters(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    GROUP: batch[GROUP],
                    "topic_no": _find_nearest_centroids(centroids, batch),
                }
            )

    assigned = materialize(
        map_batches(vectors, assign_clusters, f"{GROUP} string, topic_no int")
    )
    labelled = lookup_join(
        assigned,
        _build_topic_labels(weighted.join(assigned, GROUP)),
        ["topic_no"],
        [GROUP],
    )
    return labelled.select(GROUP, "topic_no", "topic")


def topic_demand(
    observations: DataFrame, groups: DataFrame, topics: DataFrame
) -> DataFrame:
    """Count distinct postings and opportunities per week, observed role and topic.

    Groups without a topic are counted under a null topic, so a role's rows sum to its total demand.
    """
    key_columns = ["week_start", "search_role"]
    week_and_role = [week_start("extract_date").alias("week_start"), "search_role"]
    observed = join_observations(
        groups.select(*POSTING_KEY, GROUP), observations, per=week_and_role
    )
    group_counts = observed.groupBy(*key_columns, GROUP).count()
    return (
        group_counts.join(topics, GROUP, "left")
        .groupBy(*key_columns, "topic_no", "topic")
        .agg(F.sum("count").alias("postings"), F.count("*").alias("opportunities"))
    )


def _compute_word_weights(groups: DataFrame) -> DataFrame:
    """Weight each term by its IDF times the smoothed KL divergence of its role distribution."""
    num_groups = max(groups.count(), 1)
    role_shares = groups.groupBy("search_role").agg(
        (F.count("*") / num_groups).alias("role_share")
    )
    occurrences = groups.select("search_role", F.explode("terms").alias("term"))
    role_term_counts = lookup_join(
        occurrences.groupBy(occurrences.columns).count(),
        role_shares,
        ["search_role"],
        ["term"],
    )

    count, doc_freq = F.col("count"), F.sum("count")
    log_likelihood_ratio = F.sum(
        count * F.log(count / F.col("role_share"))
    ) - doc_freq * F.log(doc_freq)
    # Rare terms can correlate with a role by chance, so smooth with a pseudocount of 100.
    divergence = F.round(log_likelihood_ratio, 6) / (doc_freq + 100) + 0.001
    return role_term_counts.groupBy("term").agg(
        (divergence * F.log1p(num_groups / doc_freq)).alias("weight")
    )


def _to_coo_arrays(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO arrays of row indices, feature indices and weights."""
    entries = vectors["entries"]
    features, weights = (column.to_numpy() for column in entries.flatten().flatten())
    return entries.value_parent_indices().to_numpy(), features, weights


def _cosine_similarities(centroid: np.ndarray, vectors: pa.RecordBatch) -> np.ndarray:
    rows, features, weights = _to_coo_arrays(vectors)
    return np.bincount(rows, centroid[features] * weights, len(vectors))


def _find_nearest_centroids(
    centroids: np.ndarray, vectors: pa.RecordBatch
) -> np.ndarray:
    return np.argmax(
        [_cosine_similarities(centroid, vectors) for centroid in centroids], 0
    ).astype(np.int32)


def _init_centroids(vectors: DataFrame, topics: int) -> np.ndarray:
    """Sample the groups with the smallest hashes and greedily pick those that best cover it."""
    centroids = np.zeros((topics, _NUM_FEATURES), np.int32)
    sample = vectors.orderBy(F.xxhash64(GROUP)).limit(_NUM_INIT_CANDIDATES).toArrow()
    if not len(sample):
        return centroids
    (candidates,) = sample.combine_chunks().to_batches()
    rows, features, weights = _to_coo_arrays(candidates)

    def to_dense(row: int) -> np.ndarray:
        return np.bincount(features[rows == row], weights[rows == row], _NUM_FEATURES)

    similarities = np.array(
        [_cosine_similarities(to_dense(row), candidates) for row in range(len(sample))]
    )
    max_similarities = np.zeros(len(sample))
    for centroid in centroids:
        best_idx = np.maximum(similarities, max_similarities).sum(1).argmax()
        centroid[:], max_similarities = to_dense(best_idx), np.maximum(
            similarities[best_idx], max_similarities
        )
    return centroids


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Recompute each centroid as the normalized sum of its assigned vectors.

    Each task emits one partial sum per non-zero (centroid, feature) pair.
    """

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            rows, features, weights = _to_coo_arrays(batch)
            np.add.at(
                totals,
                (_find_nearest_centroids(centroids, batch)[rows], features),
                weights,
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.flat[flat_indices]}
        )

    partial_sums = map_batches(vectors, sum_partition, "cell long, total long")
    flat_indices, sums = partial_sums.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(centroids.shape)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    norms = np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1)
    return np.ceil(_PRECISION * totals / norms).astype(np.int32)


def _build_topic_labels(topic_terms: DataFrame) -> DataFrame:
    totals = topic_terms.groupBy("topic_no", "term").agg(F.sum("weight").alias("total"))
    top_terms = top_n_per_key(
        totals, ["topic_no"], [F.desc("total"), "term"], _WORDS_PER_LABEL
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("row_no", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(
        F.array_join(sorted_terms, ", ").alias("topic")
    )
