"""Entity resolution for postings and employer names using connected components.

Nodes that share a value are each linked to the smallest of them rather than pairwise, so the edge
count is linear: a value shared by a million nodes produces a million edges.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import any_of, surrogate_key
from jobtide.functions.text import normalize, word_count
from jobtide.operators.graphs import connected_components
from jobtide.operators.groups import fingerprint
from jobtide.operators.scale import lookup_join
from jobtide.schemas import POSTING_KEY
from jobtide.sources.scratch import materialize

_COMPANY = "normalized_company_name"


class _ClusterMetric(NamedTuple):
    """A cluster-level aggregate (`together`) and its fallback for isolated nodes (`alone`)."""

    together: Column
    alone: Column


def cluster_opportunities(postings: DataFrame) -> DataFrame:
    """Return each posting with its cluster id (the smallest member id) and cluster size.

    Postings with the same company and country, from any source, are linked if they share a
    description, or both a title and a location. Empty strings never match.
    """
    # Postings that share a description are collapsed into one node up front.
    node_key = F.coalesce(_employer_key("normalized_description"), _compact_key("id"))
    listing_key = _employer_key("normalized_job_title", "place")
    keyed_postings = materialize(
        fingerprint(postings)
        .withColumn("place", normalize("location"))
        .select(
            "id", *POSTING_KEY, node_key.alias("node"), listing_key.alias("listing")
        )
    )
    clusters = _with_cluster_metrics(
        keyed_postings.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("size")
        ),
        connected_components(_build_edges_by_value(keyed_postings, "listing")),
        cluster_id=_ClusterMetric(F.min("first_id"), alone=F.col("first_id")),
        cluster_size=_ClusterMetric(F.sum("size"), alone=F.col("size")),
    )
    multi_posting_clusters = clusters.filter(F.col("cluster_size") > 1).select(
        "node", "cluster_id", "cluster_size"
    )
    return lookup_join(
        keyed_postings, multi_posting_clusters, ["node"], spread_by=["id"]
    ).select(
        *POSTING_KEY,
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def cluster_employer_names(postings: DataFrame, min_words: int = 20) -> DataFrame:
    """Return each company name with its posting count, canonical name and cluster size.

    The canonical name is the most frequent one in the cluster. Names are linked if they publish
    the same title with the same description of at least `min_words` words; shorter descriptions
    produce too many false matches.
    """
    advert_key = F.when(
        word_count("normalized_description") >= min_words,
        _compact_key("normalized_job_title", "normalized_description"),
    )
    adverts = materialize(
        fingerprint(postings)
        .groupBy(F.col(_COMPANY).alias("node"), advert_key.alias("advert"))
        .count()
        .filter(F.col("node") != "")
    )
    most_frequent_name = F.min_by("node", F.struct(-F.col("postings"), "node"))
    clustered_names = _with_cluster_metrics(
        adverts.groupBy("node").agg(F.sum("count").alias("postings")),
        connected_components(_build_edges_by_value(adverts, "advert")),
        canonical_name=_ClusterMetric(most_frequent_name, alone=F.col("node")),
        cluster_names=_ClusterMetric(F.count("*"), alone=F.lit(1)),
    )
    return clustered_names.withColumnRenamed("node", _COMPANY)


def _compact_key(*columns: str) -> Column:
    return F.unhex(surrogate_key(*columns))


def _employer_key(*text_columns: str) -> Column:
    """Build a key scoped to company and country; null if the company or any text is empty."""
    has_empty_value = any_of(
        F.col(column) == "" for column in (_COMPANY, *text_columns)
    )
    return F.when(
        ~has_empty_value, _compact_key("search_country", _COMPANY, *text_columns)
    )


def _build_edges_by_value(df: DataFrame, value_column: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same value."""
    node_values = df.select("node", value_column).dropna()
    node_bounds = node_values.groupBy(value_column).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = node_bounds.filter(F.col("hub") != F.col("last")).drop("last")
    edges = lookup_join(
        node_values, hubs, [value_column], spread_by=["node"], how="inner"
    )
    return edges.select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _with_cluster_metrics(
    nodes: DataFrame, components: DataFrame, **metrics: _ClusterMetric
) -> DataFrame:
    labelled_nodes = materialize(nodes.join(components, "node", "left"))
    component_metrics = (
        labelled_nodes.dropna(subset="component")
        .groupBy("component")
        .agg(*(metric.together.alias(name) for name, metric in metrics.items()))
    )
    return (
        lookup_join(
            labelled_nodes, component_metrics, ["component"], spread_by=["node"]
        )
        .withColumns(
            {name: F.coalesce(name, metric.alone) for name, metric in metrics.items()}
        )
        .drop("component")
    )
