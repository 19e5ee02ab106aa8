"""Dashboard reports computed directly from the raw tables, and the full dashboard refresh."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import browse, demand, inflation, leaderboard
from jobtide.operators.browse import Search
from jobtide.operators.groups import fingerprint
from jobtide.operators.leaderboard import ALL_TIME, RECENT
from jobtide.operators.profiles import row_counts
from jobtide.operators.run_dates import (
    complete_dates,
    collect_extract_dates,
    filter_to_dates,
    filter_to_latest_date,
)
from jobtide.operators.scale import prefilter_by_batch_keys, union_all
from jobtide.operators.staging import stage_postings
from jobtide.plans.dashboard import Choice, answer, publish_dashboard
from jobtide.plans.models import build_models, get_model_inputs, open_models
from jobtide.queries import models
from jobtide.queries.workspace import catalog_skill_lists
from jobtide.schemas import POSTING_KEY
from jobtide.sources.scratch import materialize, new_scratch_path
from jobtide.sources.tables import Tables

SAVED_SEARCHES = (
    Search(),
    Search(country="de", text=" STRASSE "),
    Search(country="gb", role="data_engineer", text="quorvane"),
    Search(text="100%"),
    Search(role="ai_engineer", text="(m/w/d)"),
)
SAVED_CHOICES = (
    Choice(None, None, RECENT, "Pyrrel", "", dt.date(2026, 1, 28)),
    Choice(
        "de",
        "analytics_engineer",
        ALL_TIME,
        "Prisk BI",
        "senior",
        dt.date(2025, 12, 17),
    ),
    Choice("gb", None, RECENT, "ZQL", " remote ", dt.date(2025, 12, 25)),
)


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics: observed postings, distinct opportunities and inflation."""
    tables = Tables(spark, data_dir)
    observed_postings = inflation.observed_postings(
        tables.observations, fingerprint(tables.postings)
    )
    return inflation.overview_metrics(observed_postings)


def role_demand_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries and roles in the latest run by inflation from duplicate postings."""
    tables = Tables(spark, data_dir)
    facts = demand.role_demand_daily(*_latest_run(tables))
    return inflation.rank_role_inflation(facts, tables.labels)


def role_demand_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's postings and opportunities per labelled segment in long format."""
    tables = Tables(spark, data_dir)
    return inflation.role_demand_long(
        demand.role_demand_daily(*_latest_run(tables)), tables.labels
    )


def top_multilocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posting groups with the most job IDs in the latest run."""
    return inflation.top_multilocation_groups(*_latest_run(Tables(spark, data_dir)))


def complete_extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract dates that cover all segments and the start of the comparable window."""
    return complete_dates(Tables(spark, data_dir).observations)


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by deduplicated demand over the last 30 days of complete runs."""
    tables = Tables(spark, data_dir)
    return leaderboard.top_skills(_recent_skill_facts(tables), tables.labels)


def top_skills_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill leaderboard for every country, role and time window filter."""
    tables = Tables(spark, data_dir)
    return leaderboard.top_skills_by_filter(
        _comparable_skill_facts(tables), tables.labels
    )


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily deduplicated demand for each skill on the leaderboard."""
    tables = Tables(spark, data_dir)
    return leaderboard.skill_trend(_recent_skill_facts(tables), tables.labels)


def search_postings(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Return the 100 latest observed postings for each search by country, role and free text."""
    return browse.search_postings(models.latest_postings(spark, data_dir), searches)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight reports from one build; return row counts and the latest extract date."""
    tables = Tables(spark, data_dir)
    built_models = build_models(
        get_model_inputs(tables), new_scratch_path(spark, "models")
    )
    reports = publish_dashboard(
        built_models, tables.labels, new_scratch_path(spark, "reports"), SAVED_SEARCHES
    )
    latest_date = built_models["role_demand_daily"].agg(F.max("extract_date")).scalar()
    return row_counts("report_name", reports).withColumn("data_through", latest_date)


def browse_stored_build(
    spark: SparkSession, data_dir: str, choices: Sequence[Choice] = SAVED_CHOICES
) -> DataFrame:
    """Build the models, reload them from storage and query them with each set of filters."""
    tables = Tables(spark, data_dir)
    models_dir = new_scratch_path(spark, "models")
    build_models(get_model_inputs(tables), models_dir)
    stored_models = open_models(get_model_inputs(tables), models_dir)
    return union_all(
        answer(stored_models, tables.labels, filters).select(
            F.lit(choice_no).alias("choice_no"), "*"
        )
        for choice_no, filters in enumerate(choices, 1)
    )


def _latest_run(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the latest date's observations and a fingerprinted superset of their postings."""
    observations = filter_to_latest_date(tables.observations)
    postings = prefilter_by_batch_keys(
        tables["job_postings"], observations, POSTING_KEY
    )
    return observations, fingerprint(stage_postings(postings))


def _comparable_skill_facts(tables: Tables) -> DataFrame:
    observations = filter_to_dates(
        tables.observations, complete_dates(tables.observations)
    )
    return demand.skill_demand_daily(observations, catalog_skill_lists(tables))


def _recent_skill_facts(tables: Tables) -> DataFrame:
    """Return comparable skill facts covering at least the leaderboard's recent window.

    The window ends on the latest fact date. This is the last complete date unless no posting
    observed that day had a skill, so older observations rarely need to be aggregated.
    """
    dates = collect_extract_dates(complete_dates(tables.observations))
    recent_dates = [
        day for day in dates if (dates[-1] - day).days <= leaderboard.RECENT_DAYS
    ]
    observations = tables.observations.filter(F.col("extract_date").isin(recent_dates))
    facts = materialize(
        demand.skill_demand_daily(observations, catalog_skill_lists(tables))
    )
    if collect_extract_dates(facts)[-1:] == dates[-1:]:
        return facts
    return materialize(_comparable_skill_facts(tables))
