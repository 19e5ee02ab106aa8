"""Dashboard report tables, all derived from a single build of the models."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators import browse, inflation, leaderboard, profiles
from jobtide.operators.browse import Search
from jobtide.operators.run_dates import (
    complete_dates,
    filter_to_dates,
    filter_to_latest_date,
)
from jobtide.operators.scale import union_with_label
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import POSTING_KEY, SEGMENT_KEY
from jobtide.sources.stored import replace_table


class Choice(NamedTuple):
    """User-selected filters. None matches any country or role, but selects no skill or day."""

    country: str | None = None
    role: str | None = None
    window: str = leaderboard.RECENT
    skill_label: str | None = None
    text: str = ""
    day: dt.date | None = None


def answer(
    models: Mapping[str, DataFrame], labels: DataFrame, filters: Choice
) -> DataFrame:
    """Return four reports from built models, as rows of `report_name`, `row_no`, `item` and `amount`.

    The reports are the top `skills`, the selected skill's `trend`, the matching `postings`, and
    the selected day's `volume` per segment.
    """
    facts = filter_to_dates(
        models["skill_demand_daily"], complete_dates(models["role_demand_daily"])
    )
    filter_args = filters.country, filters.role, filters.window
    skills = leaderboard.top_skills(facts, labels, *filter_args)
    trend = leaderboard.get_skill_trend(
        facts, labels, filters.skill_label, *filter_args
    )
    search = Search(filters.country, filters.role, filters.text)
    postings = browse.search_postings(models["latest_postings"], [search])
    volume = profiles.segment_volume(models["stage_observations"], filters.day)

    def number_rows(df: DataFrame, item: Column, amount_col: str) -> DataFrame:
        """Number rows by item. With one row per date or segment, an unpartitioned window is safe."""
        return df.select(
            F.row_number().over(Window.orderBy(item)).cast("long"), item, amount_col
        )

    reports = {
        "skills": skills.select("row_no", "skill_label", "total_skill_mentions"),
        "trend": number_rows(
            trend, F.col("extract_date").cast("string"), "deduped_posting_groups"
        ),
        "postings": postings.select(
            "row_no", F.concat_ws("|", *POSTING_KEY), "times_observed"
        ),
        "volume": number_rows(
            volume, F.concat_ws("|", *SEGMENT_KEY), "observation_count"
        ),
    }
    columns = ["row_no", "item", "amount"]
    return union_with_label(
        "report_name", {name: df.toDF(*columns) for name, df in reports.items()}
    )


def publish_dashboard(
    models: Mapping[str, DataFrame],
    labels: DataFrame,
    folder: str,
    searches: Sequence[Search] = (Search(),),
) -> dict[str, DataFrame]:
    """Overwrite the eight report tables in `folder` and return the stored tables by name."""
    observations = models["stage_observations"]
    latest_postings = models["latest_postings"]
    dates = replace_table(
        complete_dates(observations), folder, "complete_extract_dates"
    )
    skill_facts = filter_to_dates(models["skill_demand_daily"], dates)
    role_facts = filter_to_latest_date(models["role_demand_daily"])
    report_builders = {
        "overview_metrics": partial(inflation.overview_metrics, latest_postings),
        "role_demand_latest": partial(
            inflation.rank_role_inflation, role_facts, labels
        ),
        "role_demand_long": partial(inflation.role_demand_long, role_facts, labels),
        "top_multilocation_groups": partial(
            inflation.top_multilocation_groups,
            filter_to_latest_date(observations),
            models["posting_groups"],
        ),
        "top_skills": partial(leaderboard.top_skills, skill_facts, labels),
        "skill_trend": partial(leaderboard.skill_trend, skill_facts, labels),
        "search_postings": partial(browse.search_postings, latest_postings, searches),
    }

    def write_report(
        name: str, builder: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, replace_table(builder(), folder, name)

    writes = [
        partial(write_report, name, builder)
        for name, builder in report_builders.items()
    ]
    return {
        "complete_extract_dates": dates,
        **dict(run_concurrently(labels.sparkSession, writes)),
    }
