"""Job market queries: inflation, turnover, locations, countries, weekly trends and salaries."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import inflation, market, salaries, sketches, turnover
from jobtide.operators.groups import fingerprint
from jobtide.operators.run_dates import complete_dates, filter_to_dates
from jobtide.operators.staging import stage_postings
from jobtide.operators.tagging import tag_postings
from jobtide.plans.weekly_report import write_weekly_reports
from jobtide.sources.scratch import materialize, new_scratch_path
from jobtide.sources.stored import replace_table
from jobtide.sources.tables import Tables


def inflation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posting inflation into cross-location and same-location duplicates."""
    return inflation.inflation_breakdown(_observed_postings(Tables(spark, data_dir)))


def company_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers and recruiters whose duplicate adverts inflate posting counts."""
    return inflation.company_inflation(_observed_postings(Tables(spark, data_dir)))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's exclusive advert count and its listing delay for shared adverts."""
    return market.source_overlap(fingerprint(Tables(spark, data_dir).postings))


def posting_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and dropped postings per segment between consecutive runs."""
    return turnover.posting_churn(Tables(spark, data_dir).observations)


def opportunity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and duration of each opportunity's continuous listing periods."""
    tables = Tables(spark, data_dir)
    return turnover.opportunity_spells(
        tables.observations, fingerprint(tables.postings)
    )


def location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per location and role, splitting each opportunity across its locations."""
    tables = Tables(spark, data_dir)
    return market.location_demand(tables.observations, fingerprint(tables.postings))


def country_skill_comparison(
    spark: SparkSession, data_dir: str, first: str = "de", second: str = "gb"
) -> DataFrame:
    """Compare two countries by the share of each role's opportunities that mention each skill."""
    return market.country_skill_comparison(
        *_comparable_observations_and_tags(Tables(spark, data_dir)), first, second
    )


def weekly_market_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a Markdown report per week and return its metrics per country and role."""
    folder = folder or new_scratch_path(spark, "weekly")
    metrics = market.weekly_market(
        *_comparable_observations_and_tags(Tables(spark, data_dir))
    )
    stored_metrics = replace_table(metrics, folder, "weekly_market")
    write_weekly_reports(stored_metrics, folder)
    return stored_metrics


def approx_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and roll them up to approximate distinct counts by week and segment."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.daily_sketches(
        tables.observations, fingerprint(tables.postings)
    )
    return sketches.roll_up_sketches(
        replace_table(
            daily_sketches, new_scratch_path(spark, "sketches"), "daily_sketches"
        )
    )


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary coverage and exact quartiles per country, role and currency."""
    return salaries.salary_benchmarks(Tables(spark, data_dir).postings)


def approx_skill_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per skill, country and currency."""
    tables = Tables(spark, data_dir)
    return salaries.skill_salaries(tables.postings, tables.dictionary)


def _observed_postings(tables: Tables) -> DataFrame:
    fingerprinted = fingerprint(stage_postings(tables.postings))
    return inflation.observed_postings(tables.observations, fingerprinted)


def _comparable_observations_and_tags(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return observations on complete dates and skill tags, with markers, for all postings."""
    tags = tag_postings(
        fingerprint(tables.postings), tables.dictionary, with_markers=True
    )
    observations = filter_to_dates(
        tables.observations, complete_dates(tables.observations)
    )
    return observations, materialize(tags.drop("category"))
