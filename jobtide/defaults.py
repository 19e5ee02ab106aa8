"""Default configuration for a new installation. Jobs read it from the configuration tables."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators.rules import Rule
from jobtide.sources.tables import create_literal_df

# Countries and roles to search, in load order, with their display names.
COUNTRIES = {"de": "Germany", "gb": "United Kingdom"}
ROLES = {
    "data_engineer": "Data Engineer",
    "analytics_engineer": "Analytics Engineer",
    "ai_engineer": "AI Engineer",
}

# Accepted skill categories, with their display names.
CATEGORIES = {
    "programming": "Programming",
    "orchestration": "Orchestration",
    "transformation": "Transformation",
    "big_data": "Big Data",
    "warehouse": "Warehouse",
    "database": "Database",
    "cloud": "Cloud",
    "devops": "DevOps",
    "bi": "BI",
    "ai": "AI",
    "mlops": "MLOps",
}

# Seed skill dictionary by category. Each skill name is also its match pattern.
SKILLS = {
    "programming": ["python", "sql", "java", "scala"],
    "orchestration": ["airflow", "dagster", "prefect"],
    "transformation": ["dbt"],
    "big_data": ["spark", "kafka"],
    "warehouse": ["snowflake", "bigquery", "redshift"],
    "database": ["postgresql", "mysql", "mongodb"],
    "cloud": ["aws", "azure", "gcp"],
    "devops": ["docker", "kubernetes", "terraform"],
    "bi": ["tableau", "power bi", "looker"],
    "ai": ["machine learning", "tensorflow", "pytorch"],
    "mlops": ["mlflow"],
}

# Display name overrides for skills that title-casing would get wrong.
SKILL_NAMES = {
    "aws": "AWS",
    "gcp": "GCP",
    "sql": "SQL",
    "dbt": "dbt",
    "power bi": "Power BI",
    "postgresql": "PostgreSQL",
    "mysql": "MySQL",
    "mongodb": "MongoDB",
    "mlflow": "MLflow",
}

ACCEPTED_SEGMENTS = {"search_country": list(COUNTRIES), "search_role": list(ROLES)}

# Default data tests. Non-nullable columns per table:
_REQUIRED_COLUMNS = {
    "skill_dictionary": "skill category pattern",
    "job_postings": "source job_id raw_json loaded_at extract_date",
    "job_posting_observations": "source job_id search_country search_role extract_date observed_at",
    "stage_postings": "source job_id search_country search_role extract_date loaded_at",
    "stage_observations": """observation_id source job_id search_country search_role extract_date
        observed_at""",
    "posting_groups": "posting_group_id source job_id search_country search_role extract_date",
    "posting_skills": "job_skill_id job_id skill category",
    "role_demand_daily": """role_demand_daily_id source extract_date search_country search_role
        observed_posting_count deduped_posting_group_count""",
    "skill_demand_daily": """skill_demand_daily_id source extract_date search_country search_role
        skill category posting_count deduped_posting_group_count""",
    "segment_skill_demand": """country_role_skill_demand_id source search_country search_role skill
        category total_skill_mentions deduped_total_skill_mentions active_run_days
        avg_skill_mentions_per_run deduped_avg_skill_mentions_per_run latest_extract_date""",
    "deduped_skill_demand": """skill_demand_dashboard_id source search_country search_role skill
        category total_skill_mentions active_run_days avg_skill_mentions_per_run
        latest_extract_date""",
    "latest_postings": """latest_posting_id source job_id posting_group_id job_title search_country
        search_role first_observed_date latest_extract_date times_observed""",
}
# Columns that must each be unique:
_UNIQUE_KEYS = {
    "skill_dictionary": "skill",
    "stage_postings": "job_id",
    "stage_observations": "observation_id",
    "posting_groups": "job_id",
    "posting_skills": "job_skill_id",
    "role_demand_daily": "role_demand_daily_id",
    "skill_demand_daily": "skill_demand_daily_id",
    "segment_skill_demand": "country_role_skill_demand_id",
    "deduped_skill_demand": "skill_demand_dashboard_id",
    "latest_postings": "latest_posting_id job_id",
}
# Models that may contain only the accepted countries and roles:
_SEGMENTED_MODELS = """stage_postings stage_observations posting_groups role_demand_daily
    skill_demand_daily segment_skill_demand deduped_skill_demand latest_postings"""
# Models with a foreign key to each (parent table, column):
_CHILD_MODELS = {
    ("stage_postings", "job_id"): """stage_observations posting_groups posting_skills
        latest_postings""",
    (
        "skill_dictionary",
        "skill",
    ): """posting_skills skill_demand_daily segment_skill_demand
        deduped_skill_demand""",
}
# Per model, a deduplicated count and the source count it must not exceed:
_UPPER_BOUNDS = {
    "skill_demand_daily": ("deduped_posting_group_count", "posting_count"),
    "segment_skill_demand": ("deduped_total_skill_mentions", "total_skill_mentions"),
}


def build_default_rules() -> list[Rule]:
    """Build the default data tests for the raw tables, skill dictionary and models."""
    return [Rule(rule_id, *spec) for rule_id, spec in enumerate(_iter_test_specs(), 1)]


def configuration(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the four default configuration tables, keyed by name."""
    segments = enumerate(product(COUNTRIES, ROLES), 1)
    labels = {
        "country": COUNTRIES,
        "role": ROLES,
        "category": CATEGORIES,
        "skill": SKILL_NAMES,
    }
    table_rows = {
        "search_segments": [
            (n, c, role, role.replace("_", " ")) for n, (c, role) in segments
        ],
        "skill_dictionary": [
            (s, category, s) for category in SKILLS for s in SKILLS[category]
        ],
        "display_labels": [
            (kind, *entry) for kind in labels for entry in labels[kind].items()
        ],
        "quality_rules": build_default_rules(),
    }
    return {
        name: create_literal_df(spark, table_rows[name], schemas.TABLE_SCHEMAS[name])
        for name in table_rows
    }


def _iter_test_specs() -> Iterator[tuple]:
    for test_type, columns_by_model in (
        ("not_null", _REQUIRED_COLUMNS),
        ("unique", _UNIQUE_KEYS),
    ):
        for model, columns in columns_by_model.items():
            for column in columns.split():
                yield model, column, test_type
    yield "skill_dictionary", "category", "accepted_values", list(CATEGORIES)
    for model, (column, values) in product(
        _SEGMENTED_MODELS.split(), ACCEPTED_SEGMENTS.items()
    ):
        yield model, column, "accepted_values", values
    for (parent, column), models in _CHILD_MODELS.items():
        for model in models.split():
            yield model, column, "relationships", None, parent, column
    for model, (column, bound_column) in _UPPER_BOUNDS.items():
        yield model, column, "at_most", None, None, bound_column
