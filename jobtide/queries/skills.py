"""Analytical queries on skills and the dictionaries used for skill tagging."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import skills
from jobtide.operators.groups import fingerprint
from jobtide.operators.tagging import deduplicate_patterns, tag_postings, taxonomy_tags
from jobtide.sources.tables import Tables


def tagging_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skill dictionary's coverage of the posting catalog."""
    tables = Tables(spark, data_dir)
    return skills.tagging_coverage(tables.postings, tables.dictionary)


def taxonomy_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag postings with skills from the large taxonomy, which has multiple patterns per skill."""
    tables = Tables(spark, data_dir)
    return taxonomy_tags(tables.postings, tables["skill_taxonomy"])


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each skill's coverage would change if the taxonomy replaced the dictionary."""
    tables = Tables(spark, data_dir)
    taxonomy = tables["skill_taxonomy"]
    return skills.dictionary_change_impact(tables.postings, tables.dictionary, taxonomy)


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise skill co-occurrence, counting each posting group once."""
    tables = Tables(spark, data_dir)
    tags = tag_postings(
        fingerprint(tables.postings), tables.dictionary, with_markers=True
    )
    return skills.skill_cooccurrence(tags)


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of taxonomy skills in the co-occurrence graph."""
    tables = Tables(spark, data_dir)
    tags = tag_postings(
        fingerprint(tables.postings), deduplicate_patterns(tables["skill_taxonomy"])
    )
    return skills.skill_centrality(tags)
