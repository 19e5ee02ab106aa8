"""Track each posting's first and last observed dates, days observed and latest segment.

A posting's observations are aggregated into a summary that can be merged idempotently: its set of
dates, bounded by the number of calendar days, and its latest observation. The batch model, the
upsert job and the streaming job all maintain this same summary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import surrogate_key
from jobtide.operators.groups import GROUP
from jobtide.schemas import POSTING_JOIN_KEY, POSTING_KEY, SEGMENT_KEY

SUMMARY_SCHEMA = """
    source string, job_id string, dates array<date>,
    latest struct<day_rank: int, time_rank: bigint, search_country: string, search_role: string>
"""


def summarize_observations(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate observations into one summary per posting, with any extra aggregates."""
    # The minimum of this struct picks the latest date, then the latest load, then the first segment.
    recency_key = F.struct(
        (-F.unix_date("extract_date")).alias("day_rank"),
        (-F.unix_micros("observed_at")).alias("time_rank"),
        *SEGMENT_KEY,
    )
    return observations.groupBy(POSTING_JOIN_KEY).agg(
        F.collect_set("extract_date").alias("dates"),
        F.min(recency_key).alias("latest"),
        *extra_aggs,
    )


def merge_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each posting's partial summaries into one. Expects only a few per posting."""
    return summaries.groupBy(POSTING_JOIN_KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
        F.min("latest").alias("latest"),
        *extra_aggs,
    )


def lifetimes(summaries: DataFrame) -> DataFrame:
    """Flatten summaries into latest segment, first and last date, and distinct date count."""
    return summaries.select(
        *POSTING_KEY,
        *(f"latest.{name}" for name in SEGMENT_KEY),
        F.array_min("dates").alias("first_observed_date"),
        F.array_max("dates").alias("latest_extract_date"),
        F.size("dates").cast("long").alias("times_observed"),
        *summaries.drop(*POSTING_KEY, "dates", "latest").columns,
    )


def latest_postings(observations: DataFrame, grouped_postings: DataFrame) -> DataFrame:
    """Return each catalog posting observed at least once, with its group id and lifetime.

    `country` is where the posting was first seen, `search_country` where it was last seen.
    """
    posting_lifetimes = lifetimes(summarize_observations(observations))
    return to_latest_postings(
        posting_lifetimes.join(grouped_postings.drop(*SEGMENT_KEY), POSTING_JOIN_KEY)
    )


def to_latest_postings(enriched_lifetimes: DataFrame) -> DataFrame:
    """Build the `latest_postings` output from lifetimes that already have the posting columns."""
    return enriched_lifetimes.select(
        surrogate_key(*POSTING_KEY).alias("latest_posting_id"),
        *POSTING_KEY,
        GROUP,
        "job_title",
        "company_name",
        "location",
        "country",
        *SEGMENT_KEY,
        "normalized_company_name",
        "normalized_job_title",
        "posted_date",
        "first_observed_date",
        "latest_extract_date",
        "times_observed",
        "redirect_url",
    )
