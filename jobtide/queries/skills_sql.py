"""DuckDB reference SQL for the queries in `skills`."""

from jobtide.queries.shared_sql import TAGS, match_skills

_TAXONOMY_TAGS = f"{TAGS}, taxonomy_tags AS ({match_skills('skill_taxonomy')})"

TAGGING_COVERAGE = f"""
WITH {TAGS}
SELECT count(*) AS skill_matches, count(DISTINCT (source, job_id)) AS matched_postings,
    count(DISTINCT skill) AS matched_skills,
    (SELECT count(*) FROM job_postings) AS total_postings,
    (SELECT count(*) FROM skill_dictionary) AS total_skills
FROM tags
"""

TAXONOMY_TAGGING = f"""
WITH {_TAXONOMY_TAGS}
SELECT source, job_id, skill, min(category) AS category,
    count(DISTINCT pattern) AS matched_patterns
FROM taxonomy_tags GROUP BY ALL
"""

DICTIONARY_CHANGE_IMPACT = f"""
WITH {_TAXONOMY_TAGS},
compared AS (
    FROM (SELECT DISTINCT id, skill, posting_group_id AS old FROM tags)
    FULL JOIN (SELECT DISTINCT id, skill, posting_group_id AS new FROM taxonomy_tags)
    USING (id, skill)
)
SELECT skill, count(old) AS postings_before, count(new) AS postings_after,
    count(new) FILTER (old IS NULL) AS postings_gained,
    count(old) FILTER (new IS NULL) AS postings_lost,
    count(DISTINCT old) AS groups_before, count(DISTINCT new) AS groups_after
FROM (SELECT skill FROM skill_dictionary UNION SELECT skill FROM skill_taxonomy)
LEFT JOIN compared USING (skill)
GROUP BY skill
"""

SKILL_COOCCURRENCE = f"""
WITH {TAGS},
held AS (SELECT *, count(*) OVER (PARTITION BY skill) AS holders FROM group_tags)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS groups_both,
    a.holders AS groups_a, b.holders AS groups_b,
    count(*) * (SELECT count(DISTINCT posting_group_id) FROM postings) / (a.holders * b.holders)
        AS lift
FROM held a JOIN held b USING (posting_group_id)
WHERE a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
"""

SKILL_CENTRALITY = f"""
WITH RECURSIVE {_TAXONOMY_TAGS},
held AS (SELECT DISTINCT posting_group_id, skill FROM taxonomy_tags),
arcs AS MATERIALIZED (
    SELECT a.skill, b.skill AS target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY a.skill) AS part
    FROM held a JOIN held b USING (posting_group_id)
    WHERE a.skill <> b.skill
    GROUP BY a.skill, b.skill
),
nodes AS MATERIALIZED (
    SELECT skill, count(*) AS neighbours, sum(weight)::BIGINT AS total_weight
    FROM arcs GROUP BY skill
),
ranks AS (
    SELECT 0 AS step, skill, 1 / (SELECT count(*) FROM nodes) AS centrality FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(centrality * part)
    FROM ranks JOIN arcs USING (skill) WHERE step < 20 GROUP BY step, target
)
SELECT skill, neighbours, total_weight, centrality FROM nodes JOIN ranks USING (skill)
WHERE step = 20
"""
