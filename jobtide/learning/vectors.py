"""Represent job descriptions as sparse term vectors over the full vocabulary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import words
from jobtide.operators.groups import GROUP
from jobtide.operators.scale import (
    BROADCAST_BYTES,
    first_per_key,
    fits_broadcast,
    union_all,
)
from jobtide.sources.scratch import materialize

# Broadcast overhead per entry, excluding the bytes of the term itself.
_ENTRY_BYTES = 48


def extract_group_terms(fingerprinted: DataFrame) -> DataFrame:
    """Return one row per group with its description's distinct `terms` and its first role.

    Deduplicating by group keeps heavily reposted adverts from dominating the model.
    """
    descriptions = fingerprinted.select(
        GROUP, "id", "search_role", "normalized_description"
    )
    terms = F.array_distinct(words("normalized_description")).alias("terms")
    return first_per_key(descriptions, [GROUP], ["id"]).select(
        GROUP, "search_role", terms
    )


def build_unit_vectors(documents: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Build L2-normalized vectors, with one row per `key` and term that has a `weight`."""
    weights = materialize(weights)
    terms = _join_term_weights(
        materialize(with_vector_norms(documents, key, weights)), weights
    )
    return terms.select(
        key, "term", (F.col("weight") / F.col("length")).alias("weight")
    )


def with_vector_norms(documents: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Return `key`, `terms` and the L2 norm (`length`) for each document whose key has a vector.

    Squares are summed map-side, so the shuffle moves documents rather than individual terms.
    Both inputs are read more than once, so materialize them first if they are expensive.
    """
    documents = documents.select(key, "terms")
    weight = F.col("weight")
    norms = (
        _join_term_weights(documents, weights)
        .groupBy(F.col(key).alias("measured"))
        .agg(F.sqrt(F.sum(weight * weight)).alias("length"))
    )
    join_condition = F.col(key).eqNullSafe(F.col("measured"))
    # Force a sort-merge join: stored terms compress so well that Spark would underestimate the
    # size of the documents and broadcast them.
    return documents.join(norms.hint("merge"), join_condition).drop("measured")


def l2_normalize(vectors: DataFrame, key: str) -> DataFrame:
    """Divide each `weight` by the L2 norm of its key's vector."""
    weight = F.col("weight")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return vectors.select(key, "term", (weight / norm).alias("weight"))


def _join_term_weights(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Explode each document's `terms` and inner join them to their `weight`.

    If the weights are too large to broadcast, only those of frequent terms are broadcast. A term is
    frequent if its share of all occurrences is at least its share of the broadcast budget. Only the
    remaining terms are shuffled, and each of them is too rare to cause skew.
    """
    occurrences = documents.withColumn("term", F.explode("terms")).drop("terms")
    weights = weights.select("term", "weight")
    if fits_broadcast(weights):
        return occurrences.join(F.broadcast(weights), "term")
    term_counts = materialize(occurrences.groupBy("term").count())
    byte_budget = (
        BROADCAST_BYTES * F.col("count") / term_counts.agg(F.sum("count")).scalar()
    )
    frequent_terms = F.broadcast(
        term_counts.filter(byte_budget >= F.octet_length("term") + _ENTRY_BYTES).select(
            "term"
        )
    )
    broadcast_joined = occurrences.join(
        F.broadcast(weights.join(frequent_terms, "term", "left_semi")), "term"
    )
    return union_all(
        [
            broadcast_joined,
            occurrences.join(frequent_terms, "term", "left_anti").join(weights, "term"),
        ]
    )
