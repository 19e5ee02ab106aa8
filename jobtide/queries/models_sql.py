"""DuckDB reference SQL for the queries in `models`."""

from jobtide.operators.staging import CLEANED_TEXT_COLUMNS
from jobtide.queries.ingest_sql import BACKFILLED_RECORDS, LOADED_TABLES
from jobtide.queries.shared_sql import (
    LIFETIMES,
    PAGES,
    POSTINGS,
    ROLE_FACTS,
    SKILL_FACTS,
    TAGS,
    fingerprint_postings,
    round_ratio_half_up,
    parse_archive_lines,
    trim_to_null,
)

_CLEANED_CTE = f"""
cleaned AS (
    SELECT * REPLACE ({", ".join(f"{trim_to_null(column)} AS {column}" for column in CLEANED_TEXT_COLUMNS)})
    FROM postings
)
"""

STAGE_POSTINGS = f"""
WITH {POSTINGS}, {_CLEANED_CTE}
SELECT source, job_id, job_title, company_name, location, country, description, salary_min,
    salary_max, currency, contract_type, category, redirect_url, created_at, posted_date,
    search_role, search_country, raw_json, loaded_at, extract_date
FROM cleaned
"""

STAGE_OBSERVATIONS = """
SELECT md5(concat_ws('|', source, job_id, search_country, search_role, extract_date))
        AS observation_id,
    * EXCLUDE (id)
FROM job_posting_observations
"""

POSTING_GROUPS = f"""
WITH {POSTINGS}, {_CLEANED_CTE}
SELECT posting_group_id, source, job_id, search_country, search_role, job_title, company_name,
    location, normalized_company_name, normalized_job_title, md5(text) AS description_hash,
    posted_date, extract_date
FROM cleaned
"""

POSTING_SKILLS = f"""
WITH {TAGS}
SELECT md5(concat_ws('|', source, job_id, skill)) AS job_skill_id, source, job_id, search_country,
    search_role, posted_date, extract_date, skill, category
FROM tags
"""

ROLE_DEMAND_DAILY = f"""
WITH {ROLE_FACTS}
SELECT md5(concat_ws('|', source, extract_date, search_country, search_role))
    AS role_demand_daily_id, *
FROM role_facts
"""

SKILL_DEMAND_DAILY = f"""
WITH {SKILL_FACTS}
SELECT md5(concat_ws('|', source, extract_date, search_country, search_role, skill))
    AS skill_demand_daily_id, *
FROM skill_facts
"""

SEGMENT_SKILL_DEMAND = f"""
WITH {SKILL_FACTS}
SELECT md5(concat_ws('|', source, search_country, search_role, skill))
        AS country_role_skill_demand_id,
    source, search_country, search_role, skill, category,
    sum(posting_count)::BIGINT AS total_skill_mentions,
    sum(deduped_posting_group_count)::BIGINT AS deduped_total_skill_mentions,
    count(DISTINCT extract_date) AS active_run_days,
    {round_ratio_half_up("total_skill_mentions", "active_run_days", 100)} AS avg_skill_mentions_per_run,
    {round_ratio_half_up("deduped_total_skill_mentions", "active_run_days", 100)}
        AS deduped_avg_skill_mentions_per_run,
    max(extract_date) AS latest_extract_date
FROM skill_facts
GROUP BY source, search_country, search_role, skill, category
"""

DEDUPED_SKILL_DEMAND = f"""
SELECT country_role_skill_demand_id AS skill_demand_dashboard_id,
    source, search_country, search_role, skill, category,
    deduped_total_skill_mentions AS total_skill_mentions, active_run_days,
    deduped_avg_skill_mentions_per_run AS avg_skill_mentions_per_run, latest_extract_date
FROM ({SEGMENT_SKILL_DEMAND})
"""

LATEST_POSTINGS = f"""
WITH {POSTINGS}, {_CLEANED_CTE}, {LIFETIMES}
SELECT md5(concat_ws('|', source, job_id)) AS latest_posting_id, source, job_id, posting_group_id,
    job_title, company_name, location, country, seen.search_country, seen.search_role,
    normalized_company_name, normalized_job_title, posted_date, first_observed_date,
    latest_extract_date, times_observed, redirect_url
FROM cleaned JOIN lifetimes seen USING (source, job_id)
"""

# SQL statements keyed by model name.
VIEWS = {
    "stage_postings": STAGE_POSTINGS,
    "stage_observations": STAGE_OBSERVATIONS,
    "posting_skills": POSTING_SKILLS,
}
STORED_TABLES = {
    "posting_groups": POSTING_GROUPS,
    "role_demand_daily": ROLE_DEMAND_DAILY,
    "skill_demand_daily": SKILL_DEMAND_DAILY,
    "segment_skill_demand": SEGMENT_SKILL_DEMAND,
    "deduped_skill_demand": DEDUPED_SKILL_DEMAND,
    "latest_postings": LATEST_POSTINGS,
}

BUILD_MODELS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, '{materialization}' AS materialized, count(*) AS row_count FROM ({sql})"
    for materialization, models in (("view", VIEWS), ("table", STORED_TABLES))
    for name, sql in models.items()
)

RECURRING_BATCH_RUN = f"""
WITH {PAGES},
final_archive AS (
    FROM extracted
    UNION ALL BY NAME
    FROM archive_lines ANTI JOIN archived_runs USING (search_country, search_role, extract_date)
),
lines AS ({parse_archive_lines("final_archive")}),
{BACKFILLED_RECORDS}, {LOADED_TABLES}
SELECT source, o.extract_date, o.search_country, o.search_role,
    count(DISTINCT job_id) AS observed_posting_count,
    count(DISTINCT posting_group_id) AS deduped_posting_group_count
FROM final_log o LEFT JOIN ({fingerprint_postings("final_catalog")}) USING (source, job_id)
GROUP BY ALL
"""
