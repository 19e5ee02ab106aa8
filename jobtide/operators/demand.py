"""Aggregate role and skill demand, counted by postings and by posting groups.

Dates without a run have no rows and are never zero-filled. All distinct counts are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import surrogate_key
from jobtide.functions.numbers import ratio_half_up
from jobtide.operators.groups import GROUP
from jobtide.operators.scale import collect_bounded
from jobtide.operators.sightings import join_observations
from jobtide.operators.tagging import is_group_invariant_pattern
from jobtide.schemas import (
    ARCHIVE_FILE_KEY,
    POSTING_JOIN_KEY,
    OBSERVATION_KEY,
    POSTING_KEY,
    RUN_KEY,
    SEGMENT_KEY,
)

SEGMENT_SKILL = ["source", *SEGMENT_KEY, "skill"]


def distinct_observations_with_groups(
    observations: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return distinct observations with their posting group, null for uncatalogued postings."""
    return join_observations(
        groups.select(*POSTING_KEY, GROUP), observations, keep_uncatalogued=True
    )


def role_demand_daily(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Count distinct postings and distinct groups per source, date and observed segment."""
    return count_roles(distinct_observations_with_groups(observations, groups))


def count_roles(observations: DataFrame) -> DataFrame:
    """Compute `role_demand_daily` from distinct observations already joined to their groups."""
    counts = observations.groupBy(RUN_KEY).agg(
        F.count("*").alias("observed_posting_count"),
        F.count_distinct(GROUP).alias("deduped_posting_group_count"),
    )
    return counts.select(surrogate_key(*RUN_KEY).alias("role_demand_daily_id"), "*")


def build_skill_lists(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each tagged posting with its group and its tags as the sorted array `skills`.

    Joining observations to these lists gives one row per observation, whereas joining to the tags
    would fan out to one per observation and skill. The dictionary size bounds the list length.
    """
    skill_lists = tags.groupBy(POSTING_JOIN_KEY).agg(
        F.min(GROUP).alias(GROUP),
        F.sort_array(F.collect_set(F.struct("skill", "category"))).alias("skills"),
    )
    return split_into_disjoint_lists(skill_lists, dictionary)


def split_into_disjoint_lists(
    skill_lists: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Move each skill that may vary within a group to its own row, as a one-element `skills` list.

    Any two lists in a group are then equal or disjoint, so counting distinct lists counts a group
    once per skill.
    """
    varying_skills = dictionary.filter(~is_group_invariant_pattern("pattern")).select(
        "skill"
    )
    varying_names = [
        row.skill for row in collect_bounded(varying_skills, "patterns with open ends")
    ]
    if not varying_names:
        return skill_lists
    invariant_tags = F.filter("skills", lambda tag: ~tag.skill.isin(varying_names))
    singletons = F.transform(
        F.array_except("skills", invariant_tags), lambda tag: F.array(tag)
    )
    return skill_lists.withColumn(
        "skills", F.explode(F.array_append(singletons, invariant_tags))
    )


def skill_demand_daily(
    observations: DataFrame, skill_lists: DataFrame, greatest: Sequence[str] = ()
) -> DataFrame:
    """Count distinct postings and distinct groups per source, date, observed segment and skill.

    `skill_lists` comes from `build_skill_lists`. For each observation column in `greatest`, the
    result also includes its maximum over the observations counted in the row.
    """
    max_aggs = [F.max(name).alias(name) for name in greatest]
    if max_aggs:
        observations = observations.groupBy(OBSERVATION_KEY).agg(*max_aggs)
    return count_skills(
        join_observations(
            skill_lists, observations, per=[*ARCHIVE_FILE_KEY, *greatest]
        ),
        *max_aggs,
    )


def count_skills(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `skill_demand_daily` from distinct observations joined to disjoint skill lists."""
    group_counts = observations.groupBy(GROUP, *RUN_KEY, "skills").agg(
        F.count("*").alias("postings"), *extra_aggs
    )
    counts = (
        group_counts.select("*", F.inline("skills"))
        .groupBy(*RUN_KEY, "skill", "category")
        .agg(
            F.sum("postings").alias("posting_count"),
            F.count("*").alias("deduped_posting_group_count"),
            *extra_aggs,
        )
    )
    return counts.select(
        surrogate_key(*RUN_KEY, "skill").alias("skill_demand_daily_id"), "*"
    )


def segment_skill_demand(daily_demand: DataFrame) -> DataFrame:
    """Sum each skill's daily demand per segment, and average it over the dates it appeared on."""
    totals = daily_demand.groupBy(*SEGMENT_SKILL, "category").agg(
        F.sum("posting_count").alias("total_skill_mentions"),
        F.sum("deduped_posting_group_count").alias("deduped_total_skill_mentions"),
        F.count("extract_date").alias("active_run_days"),
        F.max("extract_date").alias("latest_extract_date"),
    )

    def average_per_run(total_column: str) -> Column:
        return ratio_half_up(F.col(total_column), F.col("active_run_days"), places=2)

    return totals.select(
        surrogate_key(*SEGMENT_SKILL).alias("country_role_skill_demand_id"),
        *SEGMENT_SKILL,
        "category",
        "total_skill_mentions",
        "deduped_total_skill_mentions",
        "active_run_days",
        average_per_run("total_skill_mentions").alias("avg_skill_mentions_per_run"),
        average_per_run("deduped_total_skill_mentions").alias(
            "deduped_avg_skill_mentions_per_run"
        ),
        "latest_extract_date",
    )


def deduped_skill_demand(segment_demand: DataFrame) -> DataFrame:
    """Select only the deduplicated metrics, unprefixed, so dashboards avoid inflated counts."""
    return segment_demand.select(
        surrogate_key(*SEGMENT_SKILL).alias("skill_demand_dashboard_id"),
        *SEGMENT_SKILL,
        "category",
        F.col("deduped_total_skill_mentions").alias("total_skill_mentions"),
        "active_run_days",
        F.col("deduped_avg_skill_mentions_per_run").alias("avg_skill_mentions_per_run"),
        "latest_extract_date",
    )
