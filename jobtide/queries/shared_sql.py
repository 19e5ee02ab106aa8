"""SQL expressions and CTEs shared by the DuckDB reference queries.

The queries favor clarity and use naive algorithms, such as matching every pattern against every
text. This makes them an independent check of the Spark jobs, suitable for small datasets only.
"""


def collapse_non_alphanumeric(expr: str) -> str:
    """Build SQL to lowercase with full Unicode rules and replace each run outside a-z0-9 with a space."""
    lowercase_expr = f"lower(replace({expr}, chr(304), 'i' || chr(775)))"
    return f"regexp_replace({lowercase_expr}, '[^a-z0-9]+', ' ', 'g')"


def normalize_text(expr: str) -> str:
    """Build SQL to lowercase, collapse non-alphanumerics and trim. Null becomes an empty string."""
    return f"coalesce(trim({collapse_non_alphanumeric(expr)}), '')"


def trim_to_null(expr: str) -> str:
    """Build SQL to trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({expr}, ' '), '')"


def title_case(expr: str) -> str:
    """Build SQL to title-case each run of consecutive letters."""
    tokens_expr = rf"regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens_expr}], '')"


def round_ratio_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL to round a ratio of counts to the nearest 1/scale using half-up rounding."""
    return f"((2 * {scale} * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / {scale}"


def fingerprint_postings(catalog_table: str) -> str:
    """Build SQL to add normalized text columns, the posted date and the group ID to each posting."""
    return f"""
    SELECT *,
        {normalize_text("company_name")} AS normalized_company_name,
        {normalize_text("job_title")} AS normalized_job_title,
        {normalize_text("description")} AS text,
        {normalize_text("location")} AS location_key,
        make_timestamp(epoch_us(created_at))::DATE AS posted_date,
        md5(concat_ws('|', source, search_country, normalized_company_name, normalized_job_title,
            md5(text))) AS posting_group_id
    FROM {catalog_table}
    """


def match_skills(dictionary_table: str) -> str:
    """Build SQL to join each row of `postings` to the dictionary patterns its description matches."""
    return f"""
    SELECT p.* EXCLUDE (category, padded), d.skill, d.category, lower(d.pattern) AS pattern
    FROM (SELECT *, ' ' || {collapse_non_alphanumeric(trim_to_null("description"))} || ' ' AS padded FROM postings) p
    JOIN {dictionary_table} d ON padded LIKE '% ' || lower(d.pattern) || ' %'
    """


# postings: the catalog with group IDs. sightings: observations with a matching catalog posting.
POSTINGS = f"""
postings AS ({fingerprint_postings("job_postings")}),
sightings AS (
    SELECT o.*, p.posting_group_id, p.location_key
    FROM job_posting_observations o JOIN postings p USING (source, job_id)
),
observed AS (FROM postings SEMI JOIN job_posting_observations USING (source, job_id))
"""

TAGS = f"""{POSTINGS},
tags AS ({match_skills("skill_dictionary")}),
group_tags AS (SELECT DISTINCT posting_group_id, skill FROM tags)
"""

ROLE_FACTS = f"""{POSTINGS},
role_facts AS (
    SELECT source, o.extract_date, o.search_country, o.search_role,
        count(DISTINCT job_id) AS observed_posting_count,
        count(DISTINCT posting_group_id) AS deduped_posting_group_count
    FROM job_posting_observations o LEFT JOIN postings USING (source, job_id)
    GROUP BY ALL
)
"""

SKILL_FACTS = f"""{TAGS},
skill_facts AS (
    SELECT source, o.extract_date, o.search_country, o.search_role, skill, category,
        count(DISTINCT job_id) AS posting_count,
        count(DISTINCT posting_group_id) AS deduped_posting_group_count
    FROM job_posting_observations o JOIN tags USING (source, job_id)
    GROUP BY ALL
)
"""

COMPLETE_DATES = """
complete_dates AS (
    SELECT extract_date, count(DISTINCT (search_country, search_role)) AS segment_count
    FROM job_posting_observations
    GROUP BY extract_date
    QUALIFY segment_count = max(segment_count) OVER ()
)
"""

_LATEST_FIRST = (
    "ORDER BY extract_date DESC, observed_at DESC, search_country, search_role"
)

LIFETIMES = f"""
lifetimes AS (
    SELECT source, job_id,
        min(extract_date) AS first_observed_date,
        max(extract_date) AS latest_extract_date,
        count(DISTINCT extract_date) AS times_observed,
        count(*) AS sightings,
        first(search_country {_LATEST_FIRST}) AS search_country,
        first(search_role {_LATEST_FIRST}) AS search_role
    FROM job_posting_observations
    GROUP BY ALL
)
"""


def json_object_or_null(expr: str) -> str:
    """Build SQL to return the value if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def parse_archive_lines(lines_table: str) -> str:
    """Build SQL to parse non-blank lines into catalog columns, with a rejection reason if invalid."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return rf"""
    SELECT *, 'feed_a' AS source,
        doc ->> '$.id' AS job_id,
        doc ->> '$.title' AS job_title,
        doc ->> '$.company.display_name' AS company_name,
        doc ->> '$.location.display_name' AS location,
        search_country AS country,
        doc ->> '$.description' AS description,
        try_cast(doc ->> '$.salary_min' AS DECIMAL(12, 2)) AS salary_min,
        try_cast(doc ->> '$.salary_max' AS DECIMAL(12, 2)) AS salary_max,
        doc ->> '$.salary_currency' AS currency,
        doc ->> '$.contract_type' AS contract_type,
        doc ->> '$.category.label' AS category,
        doc ->> '$.redirect_url' AS redirect_url,
        doc ->> '$.created' AS created,
        try_cast(CASE
            WHEN regexp_full_match(created, '{timestamp_pattern}') THEN created || '+00'
            WHEN regexp_full_match(created, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN created
        END AS TIMESTAMPTZ) AS created_at,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN job_id IS NULL THEN 'missing_id'
            WHEN (doc ->> '$.salary_min') IS NOT NULL AND salary_min IS NULL THEN 'bad_salary'
            WHEN (doc ->> '$.salary_max') IS NOT NULL AND salary_max IS NULL THEN 'bad_salary'
            WHEN created IS NOT NULL AND created_at IS NULL THEN 'bad_created'
            WHEN salary_min > salary_max THEN 'salary_range'
        END AS reason
    FROM (SELECT *, {json_object_or_null("line_text")} AS doc FROM {lines_table})
    WHERE regexp_matches(line_text, '[^[:space:]]')
    """


LINES = f"""
lines AS ({parse_archive_lines("archive_lines")}),
good_lines AS (FROM lines WHERE reason IS NULL)
"""

# pages: search_pages with each successful response parsed. extracted: the resulting archive lines.
PAGES = f"""
pages AS (
    SELECT *,
        CASE WHEN http_status < 400 THEN {json_object_or_null("body")} END AS doc,
        json_extract(doc, '$.results[*]') AS results
    FROM search_pages
),
archived_runs AS (
    SELECT search_country, search_role, extract_date, max(run_started_at) AS run_started_at
    FROM (
        SELECT search_country, search_role, extract_date, run_started_at
        FROM pages GROUP BY ALL HAVING count(doc) = count(*)
    )
    GROUP BY ALL
),
extracted AS (
    SELECT search_country, search_role, extract_date, element::VARCHAR AS line_text,
        row_number() OVER (
            PARTITION BY search_country, search_role, extract_date ORDER BY page, place
        ) AS line_id
    FROM (
        SELECT search_country, search_role, extract_date, page,
            unnest(results) AS element, generate_subscripts(results, 1) AS place
        FROM pages NATURAL JOIN archived_runs
    )
)
"""
