"""Select extract dates: the latest date, or the dates with complete segment coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.scale import collect_bounded
from jobtide.schemas import SEGMENT_KEY


def filter_to_latest_date(df: DataFrame) -> DataFrame:
    """Filter to the latest extract date, complete or not. The filter is pushed down to the scan."""
    return df.filter(F.col("extract_date") == df.agg(F.max("extract_date")).scalar())


def complete_dates(observations: DataFrame) -> DataFrame:
    """Return the dates with the highest segment count, with the earliest as `window_start`.

    Only these dates are comparable in a trend.
    """
    coverage = observations.groupBy("extract_date").agg(
        F.count_distinct(*SEGMENT_KEY).alias("segment_count")
    )
    dates = F.collect_list("extract_date").alias("dates")
    max_coverage = (
        coverage.groupBy("segment_count")
        .agg(dates)
        .orderBy(F.desc("segment_count"))
        .limit(1)
    )
    return max_coverage.select(
        F.explode("dates").alias("extract_date"),
        "segment_count",
        F.array_min("dates").alias("window_start"),
    )


def filter_to_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter to the extract dates in `dates`, which is broadcast (at most one row per day)."""
    return df.join(
        F.broadcast(dates.select("extract_date")), "extract_date", "left_semi"
    )


def collect_extract_dates(df: DataFrame) -> list[date]:
    """Collect a batch's distinct extract dates to the driver, for pruning stored tables."""
    distinct_dates = df.select("extract_date").dropna().distinct()
    return sorted(
        row.extract_date for row in collect_bounded(distinct_dates, "extract dates")
    )
