"""DuckDB reference SQL for the queries in `quality`."""

from jobtide.defaults import ACCEPTED_SEGMENTS, CATEGORIES
from jobtide.operators.versions import AUDITED_FIELDS
from jobtide.queries.models_sql import SEGMENT_SKILL_DEMAND, SKILL_DEMAND_DAILY
from jobtide.queries.shared_sql import (
    LINES,
    POSTINGS,
    json_object_or_null,
    trim_to_null,
)

_OBSERVATION_KEY = ["source", "job_id", "search_country", "search_role", "extract_date"]
_CATALOG_BY_LOG = {
    "job_posting_observations": "job_postings",
    "exported_observations": "exported_postings",
}

# SQL templates for the failures quality_report counts, by test. Placeholders are rule fields.
RULE_FAILURES = {
    "not_null": "FROM {model_name} WHERE {column_name} IS NULL",
    "unique": "SELECT 1 FROM {model_name} GROUP BY {column_name} HAVING count({column_name}) > 1",
    "accepted_values": """SELECT DISTINCT {column_name} FROM {model_name}
        WHERE NOT list_contains({accepted_values}, {column_name})""",
    "relationships": """FROM {model_name} child WHERE {column_name} IS NOT NULL AND NOT EXISTS
        (FROM {other_model} parent WHERE parent.{other_column} = child.{column_name})""",
    "at_most": "FROM {model_name} WHERE {column_name} > {other_column}",
}

SOURCE_FRESHNESS = """
WITH newest AS (
    SELECT 'job_postings' AS table_name, max(loaded_at) AS newest_at FROM job_postings
    UNION ALL SELECT 'job_posting_observations', max(observed_at) FROM job_posting_observations
),
checks AS (
    SELECT table_name, unnest([TIMESTAMPTZ '2026-01-31 00:00:00+00',
        TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-02-02 00:00:00+00']) AS as_of,
        newest_at
    FROM newest
)
SELECT *, (epoch_us(as_of) - epoch_us(newest_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn'
        ELSE 'pass' END AS status
FROM checks
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, id, '{column}' AS column_name, count(*) AS row_count
    FROM {table} WHERE {trim_to_null(column) if column == "job_title" else column} IS NULL GROUP BY id"""
    for table, columns in {
        "exported_postings": [*_OBSERVATION_KEY, "raw_json", "loaded_at", "job_title"],
        "exported_observations": [*_OBSERVATION_KEY, "observed_at"],
    }.items()
    for column in columns
)

CHECK_UNIQUE = f"""
SELECT 'observation_key' AS check_name, {", ".join(_OBSERVATION_KEY)}, count(*) AS row_count
FROM exported_observations WHERE {" AND ".join(f"{column} IS NOT NULL" for column in _OBSERVATION_KEY)}
GROUP BY ALL HAVING row_count > 1
UNION ALL BY NAME
SELECT 'posting_key' AS check_name, source, job_id, count(*) AS row_count
FROM exported_postings WHERE source IS NOT NULL AND job_id IS NOT NULL
GROUP BY ALL HAVING row_count > 1
UNION ALL BY NAME
SELECT 'posting_job_id' AS check_name, job_id, count(*) AS row_count
FROM exported_postings WHERE job_id IS NOT NULL
GROUP BY ALL HAVING row_count > 1
"""

CHECK_ACCEPTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
        count(*) AS row_count
    FROM {table} WHERE {column} NOT IN {tuple(values)} GROUP BY ALL"""
    for table, accepted in {
        **dict.fromkeys(
            [*_CATALOG_BY_LOG, *_CATALOG_BY_LOG.values()], ACCEPTED_SEGMENTS
        ),
        "skill_taxonomy": {"category": CATEGORIES},
    }.items()
    for column, values in accepted.items()
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{log_table}' AS table_name, *,
        EXISTS (FROM {catalog_table} c WHERE c.job_id = o.job_id) AS job_id_known
    FROM (SELECT id, source, job_id, count(*) AS row_count FROM {log_table} GROUP BY ALL) o
    ANTI JOIN {catalog_table} USING (source, job_id)
    WHERE source IS NOT NULL AND job_id IS NOT NULL"""
    for log_table, catalog_table in _CATALOG_BY_LOG.items()
)

CHECK_ROW_INVARIANTS = f"""
SELECT model_name, count(excess) AS checked_rows, count(*) FILTER (excess > 0) AS failures,
    count(*) FILTER (excess = 0) AS rows_at_bound, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'skill_demand_daily' AS model_name,
        deduped_posting_group_count - posting_count AS excess
    FROM ({SKILL_DEMAND_DAILY})
    UNION ALL SELECT 'segment_skill_demand', deduped_total_skill_mentions - total_skill_mentions
    FROM ({SEGMENT_SKILL_DEMAND})
    UNION ALL SELECT 'exported_postings', salary_min - salary_max FROM exported_postings
    UNION ALL SELECT unnest(['skill_demand_daily', 'segment_skill_demand', 'exported_postings']),
        NULL
)
GROUP BY model_name
"""

POSTING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) - count(job_id) AS null_job_id,
        count(*) - count(source) AS null_source,
        count(*) - count(raw_json) AS null_raw_json,
        count(*) FILTER (salary_min > salary_max) AS invalid_salary_range
    FROM {table}""" for table in _CATALOG_BY_LOG.values()
)

OBSERVATION_PROFILE = " UNION ALL ".join(
    f"""SELECT '{log_table}' AS table_name, count(*) AS total_rows,
        count(*) - count(source) AS null_source,
        count(*) - count(job_id) AS null_job_id,
        count(*) - count(search_role) AS null_search_role,
        count(*) - count(search_country) AS null_search_country,
        count(*) - count(extract_date) AS null_extract_date,
        (SELECT count(*) FROM {log_table} ANTI JOIN {catalog_table} USING (source, job_id)) AS orphan_rows,
        (SELECT count(*) FROM (
            SELECT 1 FROM {log_table} GROUP BY {", ".join(_OBSERVATION_KEY)} HAVING count(*) > 1
        )) AS duplicate_groups
    FROM {log_table}""" for log_table, catalog_table in _CATALOG_BY_LOG.items()
)

RAW_TABLE_COUNTS = """
SELECT 'job_postings' AS table_name, count(*) AS row_count FROM job_postings
UNION ALL SELECT 'job_posting_observations', count(*) FROM job_posting_observations
"""

OBSERVATIONS_BY_ROLE_DATE = """
SELECT search_role, extract_date, count(*) AS observation_count
FROM job_posting_observations GROUP BY ALL
"""

SEGMENT_VOLUME = """
SELECT search_country, search_role, extract_date, count(*) AS observation_count
FROM job_posting_observations WHERE extract_date = DATE '2026-01-30' GROUP BY ALL
"""

UNUSUAL_RUNS = """
SELECT *, if(observations < usual_observations, 'thin', 'swollen') AS finding
FROM (
    SELECT source, extract_date, search_country, search_role, count(*) AS observations,
        median(count(*)) OVER (
            PARTITION BY source, search_country, search_role ORDER BY extract_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS usual_observations
    FROM job_posting_observations GROUP BY source, extract_date, search_country, search_role
)
WHERE observations NOT BETWEEN usual_observations / 2 AND usual_observations * 2
"""

CATALOG_RECONCILIATION = """
SELECT source, job_id,
    CASE
        WHEN count(o.id) = 0 THEN 'never_observed'
        WHEN count(p.id) = 0 THEN 'orphan'
        WHEN min(o.extract_date) < min(p.extract_date) THEN 'observed_earlier'
        ELSE 'observed_later'
    END AS issue,
    min(p.extract_date) AS catalog_date,
    min(o.extract_date) AS first_observed_date,
    count(o.id) AS observation_count
FROM job_postings p FULL JOIN job_posting_observations o USING (source, job_id)
GROUP BY source, job_id
HAVING catalog_date IS DISTINCT FROM first_observed_date
"""

DISCARDED_POSTING_CHANGES = f"""
WITH {LINES},
newest AS (
    FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_date DESC, line_id DESC) = 1
)
""" + " UNION ALL ".join(
    f"""SELECT job_id, '{field}' AS field_name, p.{field}::VARCHAR AS catalog_value,
        newest.{field}::VARCHAR AS archived_value, line_id
    FROM newest JOIN job_postings p USING (source, job_id)
    WHERE p.{field} IS DISTINCT FROM newest.{field}""" for field in AUDITED_FIELDS
)

_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(new.{field} IS DISTINCT FROM old.{field}, '{field}', NULL)"
    for field in AUDITED_FIELDS
)

POSTING_VERSIONS = f"""
WITH {LINES},
daily AS (FROM good_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY job_id, extract_date)),
compared AS (
    SELECT new.*, if(old.line_id IS NULL, NULL, concat_ws(',', {_CHANGED_FIELD_EXPRS})) AS changed_fields
    FROM daily new
    ASOF LEFT JOIN daily old ON new.job_id = old.job_id AND new.extract_date > old.extract_date
)
SELECT source, job_id, row_number() OVER history AS version_no, extract_date AS valid_from,
    lead(extract_date) OVER history AS valid_until, changed_fields, line_id
FROM compared WHERE changed_fields IS DISTINCT FROM ''
WINDOW history AS (PARTITION BY job_id ORDER BY extract_date)
"""

PAYLOAD_FIELD_INVENTORY = f"""
WITH members AS (
    SELECT source, extract_date, unnest(json_keys(doc)) AS field_name,
        unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT *, {json_object_or_null("raw_json")} AS doc FROM job_postings)
)
SELECT source, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS postings,
    min(extract_date) AS first_extract_date,
    max(extract_date) AS last_extract_date,
    field_name IN ('id', 'title', 'company', 'location', 'category', 'description', 'salary_min',
        'salary_max', 'salary_currency', 'contract_type', 'redirect_url', 'created') AS is_mapped
FROM members GROUP BY ALL
"""

LOCATION_VALUE_REVIEW = f"""
WITH {POSTINGS},
spelled AS (
    SELECT search_country, location_key, {trim_to_null("location")} AS spelling, count(*) AS n
    FROM postings GROUP BY ALL
)
SELECT search_country, location_key, sum(n)::BIGINT AS postings, count(spelling) AS spellings,
    any_value(spelling ORDER BY n DESC, spelling) AS top_spelling,
    coalesce(max(n) FILTER (spelling IS NOT NULL), 0) AS top_spelling_postings
FROM spelled GROUP BY ALL
"""
