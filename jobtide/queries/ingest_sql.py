"""DuckDB reference SQL for the queries in `ingest`."""

from jobtide.operators.payloads import MAPPED_COLUMNS
from jobtide.queries.shared_sql import LINES, PAGES

_FILE_KEY = "search_country, search_role, extract_date"
_OBSERVATION_KEY = f"source, job_id, {_FILE_KEY}"
_POSTING_COLUMNS = ", ".join(MAPPED_COLUMNS)

# Requires `lines`. Defines `records`: lines from configured segments' files with no invalid lines.
BACKFILLED_RECORDS = f"""
records AS (
    FROM lines JOIN search_segments USING (search_country, search_role)
    QUALIFY count(reason) OVER (PARTITION BY {_FILE_KEY}) = 0
)
"""

# Requires `records`. Defines the rows to insert and the catalog and log after the load.
LOADED_TABLES = f"""
new_postings AS (
    FROM records ANTI JOIN job_postings USING (source, job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_date, load_order, line_id) = 1
),
new_observations AS (
    SELECT {_OBSERVATION_KEY} FROM records EXCEPT SELECT {_OBSERVATION_KEY} FROM job_posting_observations
),
final_catalog AS (
    SELECT {_POSTING_COLUMNS}, false AS is_new FROM job_postings
    UNION ALL SELECT {_POSTING_COLUMNS}, true FROM new_postings
),
final_log AS (
    SELECT {_OBSERVATION_KEY}, false AS is_new FROM job_posting_observations
    UNION ALL SELECT *, true FROM new_observations
)
"""

EXTRACT_SUMMARY = f"""
WITH {PAGES}
SELECT {_FILE_KEY}, run_started_at, page,
    len(results) AS page_jobs,
    coalesce(sum(len(results)) OVER run, 0)::BIGINT AS run_jobs,
    first_value(try_cast(doc ->> '$.count' AS BIGINT) IGNORE NULLS) OVER run AS reported_count,
    bool_or(doc IS NULL) OVER run AS run_failed
FROM pages
WINDOW run AS (
    PARTITION BY {_FILE_KEY}, run_started_at ORDER BY page
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

# Expected rows for extract_to_archive. Payloads are equal as JSON, but formatting may differ.
EXTRACTED_LINES = f"""
WITH {PAGES}
SELECT {_FILE_KEY}, line_id AS line_no, line_text ->> '$.id' AS job_id,
    line_text ->> '$.title' AS job_title, line_text AS payload
FROM extracted
"""

ARCHIVE_REEXTRACT = f"""
WITH {PAGES},
old AS (
    SELECT {_FILE_KEY}, count(*) FILTER (regexp_matches(line_text, '[^[:space:]]')) AS size
    FROM archive_lines GROUP BY ALL
),
new AS (
    SELECT {_FILE_KEY}, count(line_id) AS size
    FROM archived_runs LEFT JOIN extracted USING ({_FILE_KEY}) GROUP BY ALL
)
SELECT {_FILE_KEY},
    CASE WHEN new.size IS NULL THEN 'kept' WHEN old.size IS NULL THEN 'created' ELSE 'replaced' END
        AS action,
    coalesce(old.size, 0) AS lines_before,
    coalesce(new.size, old.size) AS lines_after
FROM old FULL JOIN new USING ({_FILE_KEY})
"""

ARCHIVE_RANGE_SCAN = f"""
WITH {LINES},
requests AS (
    SELECT search_country, search_role,
        unnest([DATE '2026-02-02', DATE '2026-02-03', DATE '2026-02-04']) AS extract_date
    FROM search_segments
),
present AS (SELECT DISTINCT {_FILE_KEY}, true AS found FROM archive_lines),
contents AS (
    SELECT {_FILE_KEY}, list(job_id ORDER BY line_id) AS ids, bool_or(doc IS NULL) AS broken
    FROM lines GROUP BY ALL
)
SELECT {_FILE_KEY},
    CASE WHEN found IS NULL THEN 'missing' WHEN broken THEN 'malformed' ELSE 'ok' END AS status,
    if(status = 'ok', coalesce(len(ids), 0), NULL) AS records,
    if(status = 'ok', ids[1], NULL) AS first_job_id,
    if(status = 'ok', ids[-1], NULL) AS last_job_id
FROM requests LEFT JOIN present USING ({_FILE_KEY}) LEFT JOIN contents USING ({_FILE_KEY})
"""

MAP_PAYLOADS = f"""
WITH {LINES} SELECT line_id, {_POSTING_COLUMNS}, line_text AS raw_json FROM good_lines
"""

LOAD_VIOLATIONS = f"""
WITH {LINES} SELECT line_id, {_FILE_KEY}, reason FROM lines WHERE reason IS NOT NULL
"""

DAILY_LOAD = f"""
WITH {LINES},
days AS (SELECT unnest((SELECT list(DISTINCT extract_date) FROM archive_lines)) AS extract_date, *
    FROM search_segments),
present AS (SELECT DISTINCT {_FILE_KEY}, true AS found FROM archive_lines),
tally AS (SELECT {_FILE_KEY}, count(*) AS size, count(reason) AS bad FROM lines GROUP BY ALL),
failures AS (
    SELECT *, CASE WHEN found IS NULL THEN 'missing' WHEN bad > 0 THEN 'rejected' END AS failure
    FROM days LEFT JOIN present USING ({_FILE_KEY}) LEFT JOIN tally USING ({_FILE_KEY})
),
visits AS (
    SELECT *, if(
        load_order > min(load_order) FILTER (failure IS NOT NULL) OVER (PARTITION BY extract_date),
        'not_reached', coalesce(failure, 'loaded')) AS status
    FROM failures
),
records AS (FROM lines JOIN visits USING ({_FILE_KEY}) WHERE status = 'loaded'),
{LOADED_TABLES},
p AS (SELECT {_FILE_KEY}, count(*) AS n FROM new_postings GROUP BY ALL),
o AS (SELECT {_FILE_KEY}, count(*) AS n FROM new_observations GROUP BY ALL)
SELECT extract_date, search_country, search_role, status,
    if(status = 'loaded', coalesce(size, 0), NULL) AS read_records,
    if(status = 'loaded', coalesce(p.n, 0), NULL) AS inserted_postings,
    read_records - inserted_postings AS skipped_postings,
    if(status = 'loaded', coalesce(o.n, 0), NULL) AS inserted_observations,
    read_records - inserted_observations AS skipped_observations
FROM visits LEFT JOIN p USING ({_FILE_KEY}) LEFT JOIN o USING ({_FILE_KEY})
"""

BACKFILL_POSTING_CATALOG = (
    f"WITH {LINES}, {BACKFILLED_RECORDS}, {LOADED_TABLES} FROM final_catalog"
)

# Expected rows for backfill_observation_log, excluding the nondeterministic load timestamp.
BACKFILLED_SIGHTINGS = (
    f"WITH {LINES}, {BACKFILLED_RECORDS}, {LOADED_TABLES} FROM final_log"
)

LOAD_RESTART = f"""
WITH {LINES}, {BACKFILLED_RECORDS}, {LOADED_TABLES}
SELECT source, extract_date, search_country, search_role,
    count(*) FILTER (kind = 'posting') AS postings,
    count(*) FILTER (kind = 'observation') AS observations,
    count(*) FILTER (kind = 'orphan') AS orphans
FROM (
    SELECT source, {_FILE_KEY}, 'posting' AS kind FROM final_catalog
    UNION ALL SELECT source, {_FILE_KEY}, 'observation' FROM final_log
    UNION ALL SELECT source, {_FILE_KEY}, 'orphan'
        FROM final_log ANTI JOIN final_catalog USING (source, job_id)
)
GROUP BY ALL
"""

_POSTING_OUTCOMES = """
checked_postings AS (
    SELECT id, source, job_id, count(*) AS row_count,
        CASE
            WHEN source IS NULL OR job_id IS NULL OR search_role IS NULL OR search_country IS NULL
                OR raw_json IS NULL OR loaded_at IS NULL OR extract_date IS NULL
                THEN 'missing_value'
            WHEN salary_min > salary_max THEN 'salary_range'
        END AS fault
    FROM exported_postings GROUP BY ALL
),
posting_outcomes AS (
    SELECT e.id, source, job_id, row_count,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN known.id IS NOT NULL THEN 'already_present'
            WHEN e.id > min(e.id) OVER (PARTITION BY source, job_id, fault) THEN 'superseded'
            ELSE 'inserted'
        END AS outcome
    FROM checked_postings e LEFT JOIN job_postings known USING (source, job_id)
)
"""

MERGE_EXPORTED_POSTINGS = f"WITH {_POSTING_OUTCOMES} FROM posting_outcomes"

MERGE_EXPORTED_OBSERVATIONS = f"""
WITH {_POSTING_OUTCOMES},
catalogued AS (
    SELECT source, job_id, true AS found FROM job_postings
    UNION SELECT source, job_id, true FROM posting_outcomes WHERE outcome = 'inserted'
),
checked AS (
    SELECT id, {_OBSERVATION_KEY}, count(*) AS row_count,
        CASE
            WHEN source IS NULL OR job_id IS NULL OR search_role IS NULL OR search_country IS NULL
                OR extract_date IS NULL OR observed_at IS NULL THEN 'missing_value'
            WHEN found IS NULL THEN 'orphan'
        END AS fault
    FROM exported_observations LEFT JOIN catalogued USING (source, job_id) GROUP BY ALL
)
SELECT e.id, {_OBSERVATION_KEY}, row_count,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN known.id IS NOT NULL THEN 'already_present'
        WHEN e.id > min(e.id) OVER (PARTITION BY {_OBSERVATION_KEY}, fault) THEN 'superseded'
        ELSE 'inserted'
    END AS outcome
FROM checked e LEFT JOIN job_posting_observations known USING ({_OBSERVATION_KEY})
"""

SKILL_DICTIONARY_LOAD = """
SELECT *,
    category IN ('programming', 'orchestration', 'transformation', 'warehouse', 'database',
        'big_data', 'cloud', 'devops', 'bi', 'ai', 'mlops') AS category_accepted,
    regexp_full_match(lower(pattern), '[a-z0-9 %_]*') AS pattern_usable
FROM skill_dictionary
"""

RAW_STORE_SETUP = """
WITH dumped AS (
    SELECT 1 AS turn, 'job_postings' AS table_name, * FROM job_postings
    UNION ALL BY NAME
    SELECT 2 AS turn, 'job_posting_observations' AS table_name, * FROM job_posting_observations
    UNION ALL BY NAME
    SELECT 3 AS turn, 'exported_postings' AS table_name, * FROM exported_postings
    UNION ALL BY NAME
    SELECT 4 AS turn, 'exported_observations' AS table_name, * FROM exported_observations
),
checked AS (
    SELECT *, turn % 2 = 0 AS is_log,
        CASE WHEN (source || job_id || search_country || search_role || extract_date) IS NULL
                OR (observed_at IS NULL AND (raw_json IS NULL OR loaded_at IS NULL))
                THEN 'missing_value'
            WHEN salary_min > salary_max THEN 'salary_range' END AS fault
    FROM dumped
),
catalogued AS (
    SELECT source, job_id, min(turn) AS since FROM checked
    WHERE NOT is_log AND fault IS NULL GROUP BY ALL
),
refused AS (
    SELECT *, coalesce(fault, CASE WHEN coalesce(since, 5) > turn THEN 'orphan' END) AS reason
    FROM checked LEFT JOIN catalogued USING (source, job_id)
),
outcomes AS (
    SELECT *, coalesce(reason, CASE row_number() OVER (
        PARTITION BY reason, source, job_id,
            CASE WHEN is_log THEN [search_country, search_role, extract_date::VARCHAR] END
        ORDER BY turn, id
    ) WHEN 1 THEN 'inserted' ELSE 'duplicate' END) AS outcome
    FROM refused
)
SELECT table_name, outcome, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    sum(count(*) FILTER (outcome = 'inserted'))
        OVER (PARTITION BY is_log ORDER BY turn)::BIGINT AS stored_rows
FROM outcomes GROUP BY turn, is_log, table_name, outcome
"""
