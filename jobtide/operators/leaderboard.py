"""Rank skills by demand and compute their trends from the daily skill facts.

The facts must cover complete dates only, and should come from a stored table because they are
read more than once. Their grain is one row per source, date, segment and skill, so the cost of
these queries does not grow with the number of postings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.numbers import round_half_even
from jobtide.operators.browse import in_segment
from jobtide.operators.labels import with_labels
from jobtide.operators.scale import top_n, top_n_per_key

RECENT_DAYS = 30
RECENT, ALL_TIME = "last_30_days", "all"

_FILTER_COLUMNS = ["country_filter", "role_filter", "time_window"]
_LABEL_COLUMNS = ["skill_label", "category_label"]


def top_skills(
    facts: DataFrame,
    labels: DataFrame,
    country: str | None = None,
    role: str | None = None,
    time_window: str = RECENT,
    limit: int = 10,
) -> DataFrame:
    """Return the top skills in a time window. A country or role of None disables that filter."""
    daily_skills = _aggregate_daily_skills(
        _filter_facts(facts, country, role, time_window), labels
    )
    return top_n(_aggregate_skill_totals(daily_skills), _ranking_order(), limit)


def skill_trend(
    facts: DataFrame,
    labels: DataFrame,
    country: str | None = None,
    role: str | None = None,
    time_window: str = RECENT,
    limit: int = 10,
) -> DataFrame:
    """Return daily posting group counts for each top skill, omitting dates without the skill."""
    daily_skills = _aggregate_daily_skills(
        _filter_facts(facts, country, role, time_window), labels
    )
    leaderboard = (
        _aggregate_skill_totals(daily_skills).orderBy(_ranking_order()).limit(limit)
    )
    return _aggregate_trend(daily_skills.join(leaderboard, "skill_label", "left_semi"))


def get_skill_trend(
    facts: DataFrame,
    labels: DataFrame,
    skill_label: str,
    country: str | None = None,
    role: str | None = None,
    time_window: str = RECENT,
) -> DataFrame:
    """Return daily posting group counts for one skill, regardless of its rank."""
    daily_skills = _aggregate_daily_skills(
        _filter_facts(facts, country, role, time_window), labels
    )
    return _aggregate_trend(daily_skills.filter(F.col("skill_label") == skill_label))


def top_skills_by_filter(
    facts: DataFrame, labels: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top skills for every combination of country, role and time window filters.

    Country and role filters are either a labelled code or null for all. The facts are read once,
    and each row is exploded into the filter combinations it matches, at most eight.
    """

    def explode_filter_values(code_column: str, label_column: str) -> Column:
        labelled_code = F.when(F.col(label_column).isNotNull(), F.col(code_column))
        return F.explode(F.array_distinct(F.array(F.lit(None), labelled_code)))

    exploded_facts = (
        with_labels(facts, labels, "country", "role")
        .withColumn(
            "country_filter", explode_filter_values("search_country", "country_label")
        )
        .withColumn("role_filter", explode_filter_values("search_role", "role_label"))
        .withColumn("time_window", F.explode(F.lit([RECENT, ALL_TIME])))
    )
    latest_date = F.max("extract_date").over(Window.partitionBy(_FILTER_COLUMNS))
    daily_skills = _aggregate_daily_skills(
        exploded_facts, labels, _FILTER_COLUMNS
    ).withColumn("is_recent", _is_recent(latest_date))
    totals = _aggregate_skill_totals(
        daily_skills.filter(F.col("is_recent") | (F.col("time_window") == ALL_TIME)),
        _FILTER_COLUMNS,
    )
    leaderboard = top_n_per_key(totals, _FILTER_COLUMNS, _ranking_order(), limit)
    return leaderboard.select(
        *_FILTER_COLUMNS, "row_no", *totals.drop(*_FILTER_COLUMNS).columns
    )


def _filter_facts(
    facts: DataFrame, country: str | None, role: str | None, time_window: str
) -> DataFrame:
    """Filter by segment and time window. The recent window ends on the segment's latest date."""
    if time_window not in (RECENT, ALL_TIME):
        raise ValueError(
            f"the time window is {RECENT!r} or {ALL_TIME!r}, not {time_window!r}"
        )
    segment_facts = facts.filter(in_segment(country, role))
    if time_window == ALL_TIME:
        return segment_facts
    return segment_facts.filter(
        _is_recent(segment_facts.agg(F.max("extract_date")).scalar())
    )


def _is_recent(latest_date: Column) -> Column:
    return F.col("extract_date") >= F.date_sub(latest_date, RECENT_DAYS)


def _aggregate_daily_skills(
    facts: DataFrame, labels: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    daily_skills = facts.groupBy(
        *group_columns, "extract_date", "skill", "category"
    ).agg(
        F.sum("deduped_posting_group_count").alias("mentions"),
        F.count("*").alias("facts"),
    )
    return with_labels(daily_skills, labels, "skill", "category")


def _aggregate_skill_totals(
    daily_skills: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each skill that has a category label. The mean is per fact row, not per day."""
    avg_mentions = round_half_even(F.sum("mentions") / F.sum("facts"), places=2)
    return (
        daily_skills.dropna(subset="category_label")
        .groupBy(*group_columns, *_LABEL_COLUMNS)
        .agg(
            F.sum("mentions").alias("total_skill_mentions"),
            F.count_distinct("extract_date").alias("active_run_days"),
            avg_mentions.alias("avg_mentions_per_run"),
            F.max("extract_date").alias("latest_extract_date"),
        )
    )


def _aggregate_trend(daily_skills: DataFrame) -> DataFrame:
    key = ["skill_label", "extract_date"]
    return (
        daily_skills.groupBy(key)
        .agg(F.sum("mentions").alias("deduped_posting_groups"))
        .orderBy(key)
    )


def _ranking_order() -> list[Column | str]:
    return [F.desc("total_skill_mentions"), *_LABEL_COLUMNS]
