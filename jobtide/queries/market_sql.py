"""DuckDB reference SQL for the queries in `market`."""

from jobtide.queries.shared_sql import COMPLETE_DATES, POSTINGS, TAGS, trim_to_null

_SALARY_MIDPOINT = """if(salary_min > 0 AND salary_min <= salary_max,
    (salary_min + salary_max)::DOUBLE / 2, NULL)"""
_WEEK_START = "date_trunc('week', extract_date)::DATE"

INFLATION_BREAKDOWN = f"""
WITH {POSTINGS},
sizes AS (
    SELECT count(*) AS n, greatest(count(DISTINCT {trim_to_null("location")}), 1) AS places
    FROM observed GROUP BY posting_group_id
)
SELECT coalesce(sum(n), 0)::BIGINT AS source_postings, count(*) AS posting_groups,
    source_postings - posting_groups AS estimated_inflation,
    coalesce(sum(places - 1), 0)::BIGINT AS location_driven_rows,
    coalesce(sum(n - places), 0)::BIGINT AS same_location_rows
FROM sizes
"""

COMPANY_INFLATION = f"""
WITH {POSTINGS}
SELECT *, estimated_inflation / sum(estimated_inflation) OVER () AS inflation_share
FROM (
    SELECT normalized_company_name, count(*) AS source_postings,
        count(DISTINCT posting_group_id) AS posting_groups,
        source_postings - posting_groups AS estimated_inflation, max(size) AS largest_group
    FROM (SELECT *, count(*) OVER (PARTITION BY posting_group_id) AS size FROM observed)
    GROUP BY normalized_company_name
)
WHERE estimated_inflation > 0
"""

SOURCE_OVERLAP = f"""
WITH {POSTINGS},
listings AS (
    SELECT source, [search_country, normalized_company_name, normalized_job_title, text] AS advert,
        min(extract_date) AS listed_on
    FROM postings GROUP BY ALL
),
adverts AS (SELECT advert, count(*) AS sources, min(listed_on) AS since FROM listings GROUP BY ALL)
SELECT source, count(*) AS adverts, count(*) FILTER (sources = 1) AS exclusive_adverts,
    count(*) FILTER (sources > 1 AND listed_on = since) AS shared_listed_first,
    avg(listed_on - since) FILTER (sources > 1) AS shared_mean_delay_days
FROM listings JOIN adverts USING (advert) GROUP BY source
"""

POSTING_CHURN = """
WITH runs AS (
    SELECT source, search_country, search_role, extract_date, list(DISTINCT job_id) AS jobs
    FROM job_posting_observations GROUP BY ALL
),
compared AS (
    SELECT *, lag(extract_date) OVER series AS previous_date,
        coalesce(lag(jobs) OVER series, []) AS previous,
        coalesce(flatten(list(jobs) OVER series), []) AS earlier
    FROM runs
    WINDOW series AS (
        PARTITION BY source, search_country, search_role ORDER BY extract_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT source, search_country, search_role, extract_date, previous_date, len(jobs) AS postings,
    postings - len(list_intersect(jobs, earlier)) AS new_postings,
    len(list_intersect(jobs, previous)) AS retained_postings,
    postings - new_postings - retained_postings AS returned_postings,
    len(previous) - retained_postings AS dropped_postings
FROM compared
"""

OPPORTUNITY_SPELLS = f"""
WITH {POSTINGS}, {COMPLETE_DATES},
calendar AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS run_no FROM complete_dates
),
present AS (
    SELECT *, run_no - dense_rank() OVER (PARTITION BY posting_group_id ORDER BY run_no) AS missed
    FROM sightings JOIN calendar USING (extract_date)
)
SELECT posting_group_id,
    row_number() OVER (PARTITION BY posting_group_id ORDER BY missed) AS spell_no,
    min(extract_date) AS first_date, max(extract_date) AS last_date,
    count(DISTINCT extract_date) AS run_days, count(DISTINCT job_id) AS postings,
    max(run_no) = (SELECT max(run_no) FROM calendar) AS still_open
FROM present GROUP BY posting_group_id, missed
"""

LOCATION_DEMAND = f"""
WITH {POSTINGS},
listings AS (
    SELECT search_country, search_role, location_key, count(DISTINCT job_id) AS n,
        count(*) OVER (PARTITION BY search_country, search_role, posting_group_id) AS places
    FROM sightings GROUP BY search_country, search_role, location_key, posting_group_id
)
SELECT search_country, search_role, location_key, sum(n)::BIGINT AS postings,
    count(*) AS opportunities, sum(1 / places) AS opportunity_share
FROM listings GROUP BY ALL
"""

COUNTRY_SKILL_COMPARISON = f"""
WITH {TAGS}, {COMPLETE_DATES},
seen AS (
    SELECT DISTINCT search_country, search_role, posting_group_id
    FROM sightings SEMI JOIN complete_dates USING (extract_date)
    WHERE search_country IN ('de', 'gb')
),
everything AS (
    SELECT search_role, count(*) FILTER (search_country = 'de') AS de,
        count(*) FILTER (search_country = 'gb') AS gb
    FROM seen GROUP BY ALL
)
SELECT search_role, skill, count(*) FILTER (search_country = 'de') AS de_groups,
    count(*) FILTER (search_country = 'gb') AS gb_groups,
    de_groups / nullif(de, 0) AS de_share, gb_groups / nullif(gb, 0) AS gb_share,
    de_share - gb_share AS share_gap
FROM seen JOIN group_tags USING (posting_group_id) JOIN everything USING (search_role)
GROUP BY search_role, skill, de, gb
"""

WEEKLY_MARKET_REPORT = f"""
WITH {TAGS}, {COMPLETE_DATES},
used AS (
    SELECT *, {_WEEK_START} AS week_start,
        min({_WEEK_START}) OVER (PARTITION BY search_country, search_role, posting_group_id) AS first_week
    FROM sightings SEMI JOIN complete_dates USING (extract_date)
),
weeks AS (
    SELECT week_start, search_country, search_role, count(DISTINCT extract_date) AS run_days,
        count(DISTINCT (source, job_id)) AS postings,
        count(DISTINCT posting_group_id) AS opportunities,
        count(DISTINCT posting_group_id) FILTER (week_start = first_week) AS new_opportunities
    FROM used GROUP BY ALL
),
leaders AS (
    SELECT week_start, search_country, search_role, first(skill ORDER BY n DESC, skill) AS top_skill
    FROM (
        SELECT week_start, search_country, search_role, skill, count(DISTINCT posting_group_id) AS n
        FROM used JOIN group_tags USING (posting_group_id) GROUP BY ALL
    )
    GROUP BY ALL
),
before AS (
    SELECT week_start + 7 AS week_start, search_country, search_role, opportunities FROM weeks
)
SELECT weeks.*, weeks.opportunities - before.opportunities AS opportunity_change, top_skill
FROM weeks
LEFT JOIN before USING (week_start, search_country, search_role)
LEFT JOIN leaders USING (week_start, search_country, search_role)
"""

SALARY_BENCHMARKS = f"""
WITH {POSTINGS},
by_group AS (
    SELECT search_country, search_role, upper({trim_to_null("currency")}) AS currency, posting_group_id,
        count(*) AS n, count({_SALARY_MIDPOINT}) AS salaried, min({_SALARY_MIDPOINT}) AS pay
    FROM postings GROUP BY ALL
)
SELECT search_country, search_role, currency, sum(n)::BIGINT AS postings,
    sum(salaried)::BIGINT AS salaried_postings, count(pay) AS salaried_groups,
    quantile_cont(pay, 0.25) AS pay_p25, quantile_cont(pay, 0.5) AS pay_median,
    quantile_cont(pay, 0.75) AS pay_p75
FROM by_group GROUP BY ALL
"""

# The exact counts that approx_demand_rollup estimates.
EXACT_DEMAND_ROLLUP = f"""
WITH {POSTINGS},
seen AS (
    SELECT o.*, posting_group_id
    FROM (SELECT *, {_WEEK_START} AS week_start FROM job_posting_observations) o
    LEFT JOIN postings USING (source, job_id)
)
SELECT ['week_segment', 'week', 'segment', 'total'][grouping(week_start, search_role) + 1] AS level,
    week_start, search_country, search_role, count(*) AS observations,
    count(DISTINCT (source, job_id)) AS postings, count(DISTINCT posting_group_id) AS opportunities
FROM seen
GROUP BY GROUPING SETS (
    (week_start, search_country, search_role), (search_country, search_role), (week_start), ())
HAVING observations > 0
"""

# The sorted salaries whose percentiles approx_skill_salaries estimates.
EXACT_SKILL_SALARIES = f"""
WITH {TAGS}
SELECT search_country, upper({trim_to_null("currency")}) AS currency, skill,
    list_sort(list({_SALARY_MIDPOINT})) AS pays
FROM tags WHERE {_SALARY_MIDPOINT} IS NOT NULL AND {trim_to_null("currency")} IS NOT NULL
GROUP BY ALL
"""
