"""Entity resolution, near-duplicate detection and full-text search queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import resolution, similarity, text_search
from jobtide.sources.tables import Tables

SAVED_SEARCHES = ("pyrrel flarn kavrik", "Prisk-BI ZQL", "deep signal shaping tenzorel")


def opportunity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into opportunities across sources and edits."""
    return resolution.cluster_opportunities(Tables(spark, data_dir).postings)


def employer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names that share adverts and assign a canonical name to each cluster."""
    return resolution.cluster_employer_names(Tables(spark, data_dir).postings)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting groups within a company with different fingerprints but near-identical text."""
    return similarity.near_duplicate_groups(Tables(spark, data_dir).postings)


def description_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Return the top 20 opportunities per search, ranked by the BM25 score of their description."""
    return text_search.bm25_search(Tables(spark, data_dir).postings, searches)
