"""Queries that train and apply machine learning models on the postings."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.learning import discovery, pay, roles, semantic, topics
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.scale import prefilter_by_batch_keys
from jobtide.schemas import POSTING_KEY
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import Tables, create_literal_df

TRAIN_BEFORE = dt.date(2026, 1, 1)


def role_classifier(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Train a text classifier on postings before `train_before` and predict roles for the rest."""
    postings = Tables(spark, data_dir).postings
    is_training = F.col("extract_date") < train_before
    return roles.classify_roles(
        postings.filter(is_training), postings.filter(~is_training)
    )


def salary_estimate(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Estimate each posting's annual salary, training on older postings with a stated salary."""
    return pay.estimate_pay(Tables(spark, data_dir).postings, train_before)


def skill_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words outside the dictionary whose usage is most similar to known skills."""
    tables = Tables(spark, data_dir)
    return discovery.discover_skills(tables.postings, tables.dictionary)


def semantic_posting_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] | None = None
) -> DataFrame:
    """Return the ten most semantically similar opportunities per query or example posting."""
    tables = Tables(spark, data_dir)
    if searches is None:
        saved_searches = tables["saved_searches"]
        example_postings = prefilter_by_batch_keys(
            tables["job_postings"], saved_searches, POSTING_KEY
        )
        query_text = F.concat_ws(" ", "question", "description").alias("text")
        searches_with_examples = saved_searches.join(
            example_postings, POSTING_KEY, "left"
        )
        queries = searches_with_examples.select(
            "search_id", query_text, "excluded_words"
        )
    else:
        rows = [
            (search_id, question, None)
            for search_id, question in enumerate(searches, 1)
        ]
        queries = create_literal_df(
            spark, rows, "search_id bigint, text string, excluded_words string"
        )
    return semantic.build_index(tables.postings).search(materialize(queries))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions into topics within roles and return weekly demand per topic."""
    tables = Tables(spark, data_dir)
    columns = ["id", *POSTING_KEY, "search_role", GROUP, "normalized_description"]
    fingerprinted = materialize(fingerprint(tables.postings).select(columns))
    return topics.topic_demand(
        tables.observations, fingerprinted, topics.assign_topics(fingerprinted)
    )
