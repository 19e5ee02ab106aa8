"""Validate another collector's exports and merge them into the catalog and the observation log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.exports import (
    validate_observations,
    validate_postings,
    summarize_merge_outcomes,
)
from jobtide.operators.run_dates import collect_extract_dates
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import OBSERVATION_KEY, POSTING_KEY
from jobtide.sources.raw_store import RawStore
from jobtide.sources.scratch import materialize
from jobtide.sources.stored import replace_table


def merge_postings(exported: DataFrame, store: RawStore, quarantine: str) -> DataFrame:
    """Insert the first valid row of each new posting and return the outcome per exported id.

    Invalid rows are written to the quarantine folder with their rejection reason.
    """
    validated = validate_postings(exported)
    new_postings = materialize(
        store.unknown_postings(validated.filter(F.col("reason").isNull()), ["id"])
    )
    actions = [
        lambda: replace_table(
            validated.dropna(subset="reason"), quarantine, "refused_postings"
        ),
        lambda: store.append_postings(new_postings),
        lambda: summarize_merge_outcomes(validated, new_postings, POSTING_KEY),
    ]
    return run_concurrently(store.spark, actions)[-1]


def merge_observations(
    exported: DataFrame, store: RawStore, quarantine: str
) -> DataFrame:
    """Insert the first valid row of each new observation and return the outcome per exported id.

    Merge the same collector's postings first: an observation without a matching posting is an
    orphan and is quarantined along with incomplete rows.
    """
    validated = materialize(validate_observations(exported, store.postings()))
    valid_df = validated.filter(F.col("reason").isNull())
    new_observations = materialize(
        store.unknown_observations(valid_df, "id", collect_extract_dates(valid_df))
    )
    rejected_df = validated.dropna(subset="reason")
    actions = [
        lambda: replace_table(rejected_df, quarantine, "refused_observations"),
        lambda: store.append_observations(new_observations),
        lambda: summarize_merge_outcomes(validated, new_observations, OBSERVATION_KEY),
    ]
    return run_concurrently(store.spark, actions)[-1]
