"""Staging views that clean the two raw tables for all downstream models."""

from pyspark.sql import DataFrame

from jobtide.functions.dates import utc_date
from jobtide.functions.keys import surrogate_key
from jobtide.functions.text import trim_to_null
from jobtide.schemas import OBSERVATION_KEY

CLEANED_TEXT_COLUMNS = [
    "job_title",
    "company_name",
    "location",
    "country",
    "description",
    "currency",
    "contract_type",
    "category",
    "redirect_url",
]


def stage_postings(postings: DataFrame) -> DataFrame:
    """Trim text columns, convert blanks to null and add `posted_date` in UTC."""
    columns = [name for name in postings.columns if name != "id"]
    columns.insert(columns.index("created_at") + 1, "posted_date")
    cleaned = {name: trim_to_null(name) for name in CLEANED_TEXT_COLUMNS}
    return postings.withColumns(
        {**cleaned, "posted_date": utc_date("created_at")}
    ).select(columns)


def stage_observations(observations: DataFrame) -> DataFrame:
    """Replace `id` with a deterministic surrogate key derived from the natural key."""
    return observations.drop("id").select(
        surrogate_key(*OBSERVATION_KEY).alias("observation_id"), "*"
    )
