"""Approximate distinct counts of postings and opportunities over any period.

Exact daily counts are not additive, because a posting is observed on many days. HyperLogLog
sketches are mergeable and bounded in size, so a rollup never has to rescan the observation log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import week_start
from jobtide.operators.demand import distinct_observations_with_groups
from jobtide.operators.groups import GROUP
from jobtide.schemas import ARCHIVE_FILE_KEY, POSTING_KEY, SEGMENT_KEY

# 2**14 registers: 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14


def daily_sketches(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Count observations and build HLL sketches of postings and groups per date and segment."""
    distinct_observations = distinct_observations_with_groups(observations, groups)
    sketches = distinct_observations.groupBy(ARCHIVE_FILE_KEY).agg(
        F.hll_sketch_agg(F.xxhash64(*POSTING_KEY), _HLL_PRECISION).alias("postings"),
        F.hll_sketch_agg(GROUP, _HLL_PRECISION).alias("opportunities"),
    )
    counts = observations.groupBy(ARCHIVE_FILE_KEY).agg(
        F.count("*").alias("observations")
    )
    return counts.join(sketches, ARCHIVE_FILE_KEY)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per week and segment, per segment, per week and overall."""
    dimensions = ["week_start", *SEGMENT_KEY]
    by_week = F.grouping("week_start") == 0
    by_segment = F.grouping("search_role") == 0
    level = (
        F.when(by_week & by_segment, "week_segment")
        .when(by_segment, "segment")
        .when(by_week, "week")
        .otherwise("total")
    )
    merged = (
        sketches.withColumn("week_start", week_start("extract_date"))
        .groupingSets([dimensions, SEGMENT_KEY, ["week_start"], []], *dimensions)
        .agg(
            level.alias("level"),
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("postings")).alias("approx_postings"),
            F.hll_sketch_estimate(F.hll_union_agg("opportunities")).alias(
                "approx_opportunities"
            ),
        )
    )
    return merged.dropna(subset="observations").select(
        "level", *dimensions, "observations", "approx_postings", "approx_opportunities"
    )
