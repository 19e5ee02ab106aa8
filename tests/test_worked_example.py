"""End-to-end tests from archive to dashboard: nine synthetic observations, hand-computed results."""

import pytest

from jobtide import defaults
from jobtide.operators import leaderboard
from jobtide.operators.rules import quality_report
from jobtide.plans.dashboard import publish_dashboard
from jobtide.plans.load import prepare_load
from jobtide.plans.models import build_models, get_model_inputs
from jobtide.plans.setup import initialize
from jobtide.queries.dashboard import skill_trend
from jobtide.queries.market import weekly_market_report
from jobtide.sources.archive import Archive
from jobtide.sources.raw_store import RawStore
from jobtide.sources.tables import Tables, create_literal_df
from tests.builders import (
    DE,
    GB_SEGMENT,
    day,
    make_df,
    label,
    line,
    make_posting,
    seen,
    skill,
    values,
    write_tables,
)

TITLE = "Data Engineer (m/w/d)"
STACK = "Python, SQL and Power-BI."
OBSERVATIONS = [
    (1, DE, 1, TITLE, "Müller GmbH", "Berlin", STACK),
    (2, DE, 1, "Changed", "Müller GmbH", "Berlin", "Scala"),
    (
        2,
        DE,
        2,
        "DATA ENGINEER m-w-d",
        "MÜLLER GmbH",
        "Hamburg",
        "python sql and power bi",
    ),
    (2, DE, 3, TITLE, "Müller GmbH", "Berlin", STACK),
    (2, DE, 3, TITLE, "Müller GmbH", "Bonn", STACK),
    (2, DE, 4, "Frontend", None, "Berlin", "JavaScript, NoSQL, PySpark"),
    (2, GB_SEGMENT, 1, TITLE, "Müller GmbH", "Berlin", STACK),
    (2, GB_SEGMENT, 5, TITLE, "Müller GmbH", "London", STACK),
    (2, GB_SEGMENT, 6, "Python Developer", "Acme", None, None),
]


def observation_to_line(
    day_num, segment, job_id, title, company, location, description
) -> dict:
    nested_fields = {
        "company": {"display_name": company},
        "location": {"display_name": location},
    }
    return line(
        {"id": job_id, "title": title, "description": description, **nested_fields},
        day_num,
        segment,
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = Tables(spark, str(tmp_path_factory.mktemp("example")))
    initialize(spark, tables.folder)
    archive = Archive(spark, f"{tables.folder}/archive")
    archive.restore(
        make_df(
            spark, "archive_lines", [observation_to_line(*row) for row in OBSERVATIONS]
        )
    )
    prepare_load(
        archive, RawStore(spark, tables.folder), tables["search_segments"], "feed"
    ).run()
    return tables


@pytest.fixture(scope="module")
def models(data):
    build_models(get_model_inputs(data), f"{data.folder}/models")
    return build_models(get_model_inputs(data), f"{data.folder}/models")


@pytest.fixture(scope="module")
def reports(data, models):
    return publish_dashboard(models, data.labels, f"{data.folder}/dashboard")


def test_duplicate_postings_are_grouped_within_each_country(models):
    job_ids_by_group = {}
    for job_id, group_id in values(
        models["posting_groups"], "job_id", "posting_group_id"
    ):
        job_ids_by_group[group_id] = job_ids_by_group.get(group_id, "") + job_id
    assert sorted(job_ids_by_group.values()) == ["123", "4", "5", "6"]


def test_skills_are_extracted_from_first_version_of_description(models):
    assert values(models["posting_skills"], "job_id", "skill") == [
        (job_id, name) for job_id in "1235" for name in ("power bi", "python", "sql")
    ]


def test_daily_demand(models):
    key_columns = ["extract_date", "search_country"]
    roles_df = models["role_demand_daily"]
    skills_df = models["skill_demand_daily"].filter("skill = 'sql'")
    assert values(roles_df, *key_columns, *roles_df.columns[-2:]) == [
        (day(1), "de", 1, 1),
        (day(2), "de", 4, 2),
        (day(2), "gb", 3, 3),
    ]
    assert values(skills_df, *key_columns, *skills_df.columns[-2:]) == [
        (day(1), "de", 1, 1),
        (day(2), "de", 3, 1),
        (day(2), "gb", 2, 2),
    ]


def test_skill_summaries(models):
    predicate = "skill = 'python' and search_country = 'de'"
    assert models["segment_skill_demand"].filter(predicate).first()[6:] == (
        4,
        2,
        2,
        2.0,
        1.0,
        day(2),
    )
    assert models["deduped_skill_demand"].filter(predicate).first()[6:] == (
        2,
        2,
        1.0,
        day(2),
    )


def test_latest_posting_uses_segment_of_last_loaded_file(models):
    row = models["latest_postings"].filter("job_id = '1'").first()
    assert (row.job_title, row.country, row.search_country) == (TITLE, "de", "gb")
    assert (row.first_observed_date, row.times_observed) == (day(1), 2)


def test_leaderboard_counts_complete_dates_only(reports):
    assert values(reports["complete_extract_dates"]) == [(day(2), 2, day(2))]
    assert values(reports["top_skills"]) == [
        (1, "Power BI", "BI", 3, 1, 1.5, day(2)),
        (2, "Python", "Programming", 3, 1, 1.5, day(2)),
        (3, "SQL", "Programming", 3, 1, 1.5, day(2)),
    ]


def test_recent_window_spans_31_days_ending_on_latest_date_of_selected_segments(spark):
    facts_df = create_literal_df(
        spark,
        [
            (day(day_num), *segment.values(), "sql", "bi", count)
            for day_num, segment, count in (
                (1, DE, 1),
                (2, DE, 10),
                (32, DE, 100),
                (40, GB_SEGMENT, 1000),
            )
        ],
        """extract_date date, search_country string, search_role string, skill string,
        category string, deduped_posting_group_count bigint""",
    )
    labels_df = defaults.configuration(spark)["display_labels"]

    def get_total_mentions(**filters) -> int:
        return (
            leaderboard.top_skills(facts_df, labels_df, **filters)
            .first()
            .total_skill_mentions
        )

    assert get_total_mentions() == 1100
    assert get_total_mentions(country="de") == 110
    assert get_total_mentions(role="data_engineer", time_window="all") == 111


def test_recent_window_ends_on_latest_date_with_skill_mentions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        job_postings=[make_posting(1, description="SQL"), make_posting(2)],
        job_posting_observations=[seen(1, 1), seen(1, 2), seen(1, 32), seen(2, 40)],
        skill_dictionary=[skill("sql", category="bi")],
        display_labels=[label("category", "bi", "BI")],
    )
    assert values(skill_trend(spark, data_dir)) == [
        ("Sql", day(2), 1),
        ("Sql", day(32), 1),
    ]


def test_all_default_quality_rules_pass(data, models):
    report_df = quality_report(data["quality_rules"], models)
    assert values(report_df.groupBy("status").count()) == [("pass", 123)]


def test_weekly_report_renders_markdown_table(spark, data, tmp_path):
    weekly_market_report(spark, data.folder, str(tmp_path))
    (report_path,) = tmp_path.glob("week-*.md")
    lines = report_path.read_text().splitlines()
    assert lines[0] == "# Job market, week of 2025-12-29"
    assert lines[-2:] == [
        "| de | data_engineer | 1 | 4 | 2 | 2 | - | power bi |",
        "| gb | ai_engineer | 1 | 3 | 3 | 3 | - | power bi |",
    ]
