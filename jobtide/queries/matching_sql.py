"""DuckDB reference SQL for the queries in `matching`."""

from jobtide.queries.shared_sql import POSTINGS, normalize_text

# Requires `links(node, other)` with a self-loop on every node. `reach` is its transitive closure.
_REACHABILITY_CTE = """
reach AS (
    FROM links
    UNION SELECT reach.node, links.other FROM reach JOIN links ON reach.other = links.node
)
"""

OPPORTUNITY_CLUSTERS = f"""
WITH RECURSIVE {POSTINGS},
members AS MATERIALIZED (
    SELECT id, source, job_id, search_country, normalized_company_name AS company,
        normalized_job_title AS title, location_key,
        if(company <> '' AND text <> '',
            min(id) OVER (PARTITION BY search_country, normalized_company_name, text), id) AS node
    FROM postings
),
links AS MATERIALIZED (
    SELECT node, node AS other FROM members
    UNION
    SELECT a.node, b.node
    FROM members a JOIN members b USING (search_country, company, title, location_key)
    WHERE '' NOT IN (company, title, location_key)
),
{_REACHABILITY_CTE}
SELECT source, job_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM members JOIN (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node) USING (node)
"""

EMPLOYER_NAME_CLUSTERS = f"""
WITH RECURSIVE {POSTINGS},
named AS (
    SELECT normalized_company_name AS node, normalized_job_title, text, count(*) AS n
    FROM postings WHERE node <> '' GROUP BY ALL
),
sizes AS (SELECT node, sum(n)::BIGINT AS size FROM named GROUP BY node),
links AS MATERIALIZED (
    SELECT node, node AS other FROM named
    UNION
    SELECT a.node, b.node FROM named a JOIN named b USING (normalized_job_title, text)
    WHERE len(string_split(text, ' ')) >= 20
),
{_REACHABILITY_CTE}
SELECT own.node AS normalized_company_name, own.size AS postings,
    first(other ORDER BY peer.size DESC, other) AS canonical_name, count(*) AS cluster_names
FROM reach JOIN sizes own USING (node) JOIN sizes peer ON peer.node = other
GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH {POSTINGS},
texts AS (
    SELECT DISTINCT posting_group_id, source, search_country, normalized_company_name,
        string_split(text, ' ') AS words
    FROM postings WHERE normalized_company_name <> ''
),
shingles AS (
    SELECT * EXCLUDE (words, own), len(own) AS size, unnest(own) AS shingle
    FROM (
        SELECT *,
            list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)])
                AS own
        FROM texts
    )
)
SELECT a.posting_group_id AS group_a, b.posting_group_id AS group_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM shingles a JOIN shingles b USING (source, search_country, normalized_company_name, shingle)
WHERE group_a < group_b
GROUP BY group_a, group_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

DESCRIPTION_SEARCH = f"""
WITH {POSTINGS},
documents AS (
    SELECT DISTINCT posting_group_id, string_split(text, ' ') AS words
    FROM postings WHERE text <> ''
),
counts AS (
    SELECT posting_group_id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT posting_group_id, len(words) AS size, unnest(words) AS word FROM documents)
    GROUP BY posting_group_id, size, word
),
searches AS (
    SELECT DISTINCT search_text, unnest(string_split({normalize_text("search_text")}, ' ')) AS word
    FROM (VALUES ('pyrrel flarn kavrik'), ('Prisk-BI ZQL'), ('deep signal shaping tenzorel'))
        AS asked (search_text)
),
scores AS (
    SELECT search_text, posting_group_id,
        sum(ln(1 + ((SELECT count(*) FROM documents) - n + 0.5) / (n + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM documents)))) AS score
    FROM counts JOIN searches USING (word) GROUP BY ALL
)
SELECT search_text,
    row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, posting_group_id)
        AS row_no,
    posting_group_id, score
FROM scores QUALIFY row_no <= 20
"""
