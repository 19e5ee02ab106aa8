"""Search observed postings by country, role and free text."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import any_of
from jobtide.functions.text import contains_ignoring_case
from jobtide.operators.scale import top_n_per_key
from jobtide.schemas import POSTING_KEY, SEGMENT_KEY

_SEARCH_COLUMNS = ["job_title", "company_name", "location"]


def in_segment(country: str | None, role: str | None) -> Column:
    """Return a predicate matching the given country and role. None matches any value."""
    has_country = F.lit(True) if country is None else F.col("search_country") == country
    has_role = F.lit(True) if role is None else F.col("search_role") == role
    return has_country & has_role


class Search(NamedTuple):
    """Filter criteria for postings. The text is matched literally, and blank text matches all."""

    country: str | None = None
    role: str | None = None
    text: str = ""

    def admits(self) -> Column:
        """Return a predicate matching the segment, and the text in title, company or location."""
        segment_filter = in_segment(self.country, self.role)
        text = self.text.strip()
        if not text:
            return segment_filter
        return segment_filter & any_of(
            contains_ignoring_case(column, text) for column in _SEARCH_COLUMNS
        )


def search_postings(
    latest_postings: DataFrame, searches: Sequence[Search], limit: int = 100
) -> DataFrame:
    """Return each search's top matches by recency, then observation count, in a single pass."""
    search_numbers = (
        F.when(search.admits(), number) for number, search in enumerate(searches, 1)
    )
    matches = latest_postings.withColumn(
        "search_no", F.explode(F.array(*search_numbers))
    )
    sort_order = [
        F.desc("latest_extract_date"),
        F.desc("times_observed"),
        F.asc_nulls_last("company_name"),
        F.asc_nulls_last("job_title"),
        *POSTING_KEY,
    ]
    return top_n_per_key(
        matches.dropna(subset="search_no"), ["search_no"], sort_order, limit
    ).select(
        "search_no",
        "row_no",
        *POSTING_KEY,
        *_SEARCH_COLUMNS,
        *SEGMENT_KEY,
        "posted_date",
        "first_observed_date",
        "latest_extract_date",
        "times_observed",
        "redirect_url",
    )
