"""Client for fetching paginated results from the job search API."""

import datetime as dt
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.schemas import SEGMENT_KEY
from jobtide.sources.scratch import materialize

APP_ID_VARIABLE = "JOBTIDE_APP_ID"
APP_KEY_VARIABLE = "JOBTIDE_APP_KEY"

Response = tuple[int | None, str | None]


def http_get(url: str, timeout_seconds: float) -> Response:
    """Send a GET request and return its status and body, or (None, None) if there is no response.

    Requests are not retried. Errors are returned rather than raised, which also keeps the
    credentials in the URL out of logs.
    """
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


@dataclass(frozen=True)
class SearchService:
    """Client for the `<base_url>/<country>/search/<page>` endpoint."""

    base_url: str
    app_id: str
    app_key: str = field(repr=False)
    results_per_page: int = 50
    timeout_seconds: float = 20
    connections: int = 8
    transport: Callable[[str, float], Response] = http_get

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError(f"not an http or https address: {self.base_url}")
        if not (self.app_id and self.app_key):
            raise ValueError(
                f"missing credentials: set {APP_ID_VARIABLE} and {APP_KEY_VARIABLE}"
            )

    @classmethod
    def from_environment(cls, base_url: str, **settings) -> "SearchService":
        """Create a client with credentials from environment variables."""
        app_id = os.getenv(APP_ID_VARIABLE, "")
        app_key = os.getenv(APP_KEY_VARIABLE, "")
        return cls(base_url, app_id, app_key, **settings)

    def fetch(
        self, segments_df: DataFrame, pages: int | None, started_at: dt.datetime
    ) -> DataFrame:
        """Fetch pages 1 to `pages` for each segment and return them in the search_pages schema.

        If `pages` is None, each segment's page count is derived from the result count on its first
        page. At most `connections` requests run concurrently. Responses are materialised eagerly,
        so reusing the result does not call the API again.
        """
        if pages is not None and pages < 1:
            raise ValueError("at least one page must be fetched")
        pages_df = self._fetch_range(segments_df, 1, F.lit(pages or 1), started_at)
        if pages is not None:
            return pages_df
        count = F.get_json_object("body", "$.count").try_cast("long")
        page_counts_df = pages_df.select(
            *SEGMENT_KEY, F.ceil(count / self.results_per_page).alias("last_page")
        )
        multi_page_df = segments_df.join(
            page_counts_df.where(F.col("last_page") > 1).distinct(), SEGMENT_KEY
        )
        return pages_df.union(
            self._fetch_range(multi_page_df, 2, F.col("last_page"), started_at)
        )

    def _fetch_range(
        self,
        segments_df: DataFrame,
        first_page: int,
        last_page: Column,
        started_at: dt.datetime,
    ) -> DataFrame:
        requests_df = segments_df.select(
            *SEGMENT_KEY,
            "search_phrase",
            F.lit(started_at.date()).alias("extract_date"),
            F.lit(started_at).alias("run_started_at"),
            F.explode(F.sequence(F.lit(first_page), last_page.cast("long"))).alias(
                "page"
            ),
        ).withColumn("response_id", F.xxhash64(*SEGMENT_KEY, "run_started_at", "page"))
        partitioned_df = requests_df.repartition(self.connections, "response_id")
        return materialize(
            partitioned_df.mapInPandas(self._sender(), schemas.SEARCH_PAGES_SCHEMA)
        )

    def _sender(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        base_url = self.base_url.rstrip("/")
        timeout = self.timeout_seconds
        transport = self.transport
        pages_per_batch = 100
        # Query parameters the API expects in addition to the search phrase.
        base_params = {
            "app_id": self.app_id,
            "app_key": self.app_key,
            "results_per_page": self.results_per_page,
            "content-type": "application/json",
        }

        def fetch_page(request) -> tuple:
            query = urlencode({**base_params, "what": request.search_phrase})
            country = quote(request.search_country, safe="")
            return transport(
                f"{base_url}/{country}/search/{request.page}?{query}", timeout
            )

        def fetch_batches(batches):
            for batch in batches:
                for start in range(0, len(batch), pages_per_batch):
                    chunk = batch.iloc[start : start + pages_per_batch]
                    statuses, bodies = zip(
                        *map(fetch_page, chunk.itertuples()), strict=True
                    )
                    responses = {
                        "http_status": pd.array(statuses, "Int32"),
                        "body": list(bodies),
                    }
                    yield chunk.drop(columns="search_phrase").assign(**responses)

        return fetch_batches
