"""DuckDB reference SQL for the queries in `updates`, after all batches have been processed."""

from jobtide.queries.shared_sql import LIFETIMES, LINES, ROLE_FACTS, TAGS

_BATCH_ID_EXPR = """CASE
    WHEN observed_at < TIMESTAMPTZ '2026-01-14 12:00:00+00' THEN 1
    WHEN observed_at < TIMESTAMPTZ '2026-01-22 00:00:00+00' THEN 2
    ELSE 3
END"""

STREAM_POSTING_CATALOG = f"""
WITH {LINES}
SELECT source, job_id, line_id, job_title, company_name, location, description, salary_min,
    salary_max, created_at, search_country, search_role, extract_date
FROM good_lines ANTI JOIN job_postings USING (source, job_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY job_id)
"""

STREAM_OBSERVATION_LOG = f"""
WITH {LINES}
SELECT source, job_id, search_country, search_role, extract_date,
    first(written_at ORDER BY line_id) AS observed_at
FROM good_lines
ANTI JOIN job_posting_observations USING (source, job_id, search_country, search_role, extract_date)
GROUP BY ALL
"""

STREAM_ROLE_DEMAND = f"""
WITH {ROLE_FACTS}
SELECT *, observed_posting_count - deduped_posting_group_count AS estimated_inflation
FROM role_facts
"""

STREAM_SKILL_DEMAND = f"""
WITH {TAGS},
starts AS (SELECT posting_group_id, min(extract_date) AS first_date FROM postings GROUP BY ALL)
SELECT extract_date, search_country, skill, count(*) AS new_postings,
    count(DISTINCT posting_group_id) FILTER (extract_date = first_date) AS new_opportunities
FROM tags JOIN starts USING (posting_group_id)
GROUP BY ALL
"""

STREAM_POSTING_LIFETIMES = f"WITH {LIFETIMES} FROM lifetimes"

STREAM_FRESHNESS_GAPS = """
SELECT *, (epoch_us(resumed_at) - epoch_us(last_seen_at)) / 3600e6 AS gap_hours,
    if(gap_hours > 48, 'error', 'warn') AS status
FROM (
    SELECT source, search_country, search_role,
        lag(observed_at) OVER (
            PARTITION BY source, search_country, search_role ORDER BY observed_at
        ) AS last_seen_at,
        observed_at AS resumed_at
    FROM job_posting_observations
)
WHERE gap_hours > 24
"""

INCREMENTAL_SKILL_DEMAND = f"""
WITH {TAGS}
SELECT source, o.extract_date, o.search_country, o.search_role, skill, category,
    count(DISTINCT job_id) AS posting_count,
    count(DISTINCT posting_group_id) AS deduped_posting_group_count,
    max({_BATCH_ID_EXPR}) AS last_batch
FROM job_posting_observations o JOIN tags USING (source, job_id)
GROUP BY ALL
"""

LATEST_POSTINGS_UPSERT = f"""
WITH {LIFETIMES},
batches AS (
    SELECT source, job_id, min({_BATCH_ID_EXPR}) AS first_batch, max({_BATCH_ID_EXPR}) AS last_batch
    FROM job_posting_observations GROUP BY ALL
)
SELECT source, job_id, search_country, search_role, first_observed_date, latest_extract_date,
    times_observed, first_batch, last_batch
FROM lifetimes JOIN batches USING (source, job_id) SEMI JOIN job_postings USING (source, job_id)
"""
