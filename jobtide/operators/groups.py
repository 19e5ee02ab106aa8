"""Group postings that represent the same advert under different ids and locations.

A posting group, also called an *opportunity*, is the set of postings with the same source,
first-seen country, and normalised company, title and description.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import surrogate_key
from jobtide.functions.text import normalize, normalize_alphanumeric, trim_to_null
from jobtide.schemas import POSTING_KEY, SEGMENT_KEY

GROUP = "posting_group_id"
# Columns that identify two postings as the same advert.
ADVERT_KEY = [
    "search_country",
    "normalized_company_name",
    "normalized_job_title",
    "description_hash",
]
# Columns of the posting groups model besides the group id and posting key.
GROUP_DETAIL_COLUMNS = [
    *SEGMENT_KEY,
    "job_title",
    "company_name",
    "location",
    "normalized_company_name",
    "normalized_job_title",
    "description_hash",
    "posted_date",
    "extract_date",
]


def fingerprint(postings: DataFrame) -> DataFrame:
    """Add the group id and its normalised text columns to raw or staged postings.

    No shuffle is required. Normalising the description is the most expensive step of most jobs,
    so the result gets its own column for tagging to reuse. Spark prunes any unused columns.
    """
    return (
        postings.withColumn(
            "squashed_description", normalize_alphanumeric(trim_to_null("description"))
        )
        .withColumns(
            {
                "normalized_company_name": normalize("company_name"),
                "normalized_job_title": normalize("job_title"),
                "normalized_description": F.coalesce(
                    F.trim("squashed_description"), F.lit("")
                ),
            }
        )
        .withColumn("description_hash", F.md5("normalized_description"))
        .withColumn(GROUP, surrogate_key("source", *ADVERT_KEY))
    )


def posting_groups(staged_postings: DataFrame) -> DataFrame:
    """Return each posting with its group id, excluding the long text columns."""
    return build_posting_groups(fingerprint(staged_postings))


def build_posting_groups(fingerprinted_postings: DataFrame) -> DataFrame:
    """Select the `posting_groups` columns from postings that already have a group id."""
    return fingerprinted_postings.select(GROUP, *POSTING_KEY, *GROUP_DETAIL_COLUMNS)
