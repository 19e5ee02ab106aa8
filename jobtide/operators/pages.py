"""Validate search response pages, summarise their runs and extract their payloads.

A *run* is the set of pages that share a search and a start time.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.json_objects import with_json_object
from jobtide.functions.numbers import total
from jobtide.operators.scale import lookup_join
from jobtide.schemas import ARCHIVE_FILE_KEY
from jobtide.sources.scratch import materialize

EXTRACT_RUN_KEY = [*ARCHIVE_FILE_KEY, "run_started_at"]


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's job count and the match count reported by the API.

    Both are null for an invalid page: no response, an error status, or a body that is not a JSON
    object.
    """
    response_schema = "struct<count: string, results: array<struct<id: string>>>"
    parsed = with_json_object(pages, "response", F.col("body"), response_schema)
    is_valid = (F.col("http_status") < 400) & F.col("response").isNotNull()
    # Counting via the schema is the fast path, but gives null if any element is not an object.
    job_count = F.coalesce(
        F.array_size("response.results"),
        F.array_size(_parse_results_array(F.col("body"))),
        F.lit(0),
    )
    return parsed.select(
        *EXTRACT_RUN_KEY,
        "page",
        F.when(is_valid, job_count).cast("long").alias("page_jobs"),
        F.when(is_valid, F.col("response.count").try_cast("long")).alias("page_count"),
    )


def summarize_runs(validated_pages: DataFrame) -> DataFrame:
    """Return each run's first page, job count, first reported match count and failure flag."""
    page_with_count = F.when(F.col("page_count").isNotNull(), F.col("page"))
    return validated_pages.groupBy(EXTRACT_RUN_KEY).agg(
        F.min("page").alias("first_page"),
        total("page_jobs").alias("run_jobs"),
        F.min_by("page_count", page_with_count).alias("reported_count"),
        F.bool_or(F.col("page_jobs").isNull()).alias("run_failed"),
    )


def extract_summary(pages: DataFrame) -> DataFrame:
    """Return one row per page with its job count and run-level metrics."""
    validated = materialize(validate_pages(pages))
    runs = summarize_runs(validated).drop("first_page")
    return lookup_join(
        validated.drop("page_count"), runs, EXTRACT_RUN_KEY, spread_by=["page"]
    )


def extract_page_payloads(body: Column) -> Column:
    """Extract each element of a page's results array as a JSON line, preserving unknown fields.

    Spark's JSON functions are not lossless: they round numbers, reject duplicate keys or escape
    emoji. Elements are therefore sliced from the raw body, and only line breaks and escapes of
    non-ASCII characters are replaced. The body must be a valid JSON object.
    """
    separator_pattern = re.compile(r"[\s,:]*")
    escape_pattern = re.compile(r"\\\\|(?:\\u(?!00[0-7])[0-9a-fA-F]{4})+")

    def unescape_unicode(match: re.Match) -> str:
        if match[0][1] != "u":
            return match[0]
        # A lone surrogate cannot be encoded as UTF-8, so it stays escaped.
        return json.loads(f'"{match[0]}"').encode(errors="backslashreplace").decode()

    def extract_results(text: str) -> list[str]:
        decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        results, pos = [], text.index("{") + 1
        while text[pos := separator_pattern.match(text, pos).end()] != "}":
            key, pos = decode(text, pos)
            pos = separator_pattern.match(text, pos).end()
            if key == "results":
                results = []
            if key == "results" and text[pos] == "[":
                pos += 1
                while text[start := separator_pattern.match(text, pos).end()] != "]":
                    _, pos = decode(text, start)
                    results.append(
                        text[start:pos].replace("\n", " ").replace("\r", " ")
                    )
                pos = start + 1
            else:
                _, pos = decode(text, pos)
        return [escape_pattern.sub(unescape_unicode, line) for line in results]

    @F.arrow_udf("array<string>")
    def extract_payloads_udf(bodies: pa.Array) -> pa.Array:
        lines = [text and extract_results(text) for text in bodies.to_pylist()]
        return pa.array(lines, pa.list_(pa.string()))

    return extract_payloads_udf(body)


def _parse_results_array(body: Column) -> Column:
    return F.from_json(body, "results array<string>")["results"]
