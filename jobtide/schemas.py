"""Input table schemas and key columns shared across jobs."""

# Identifies a posting. Job IDs overlap across sources, so job_id alone is not unique.
POSTING_KEY = ["source", "job_id"]
# POSTING_KEY reordered for grouping and joins. Sorts are faster with the selective column first.
POSTING_JOIN_KEY = ["job_id", "source"]
# Identifies a search segment: a country and role pair.
SEGMENT_KEY = ["search_country", "search_role"]
# Identifies an archive file.
ARCHIVE_FILE_KEY = [*SEGMENT_KEY, "extract_date"]
# Identifies a search run: one source and segment on one extract date.
RUN_KEY = ["source", "extract_date", *SEGMENT_KEY]
# Identifies an observation of a posting.
OBSERVATION_KEY = [*POSTING_KEY, *SEGMENT_KEY, "extract_date"]

POSTING_FIELDS_SCHEMA = """
    source string, job_id string, job_title string, company_name string,
    location string, country string, description string, salary_min decimal(12,2),
    salary_max decimal(12,2), currency string, contract_type string, category string,
    redirect_url string, created_at timestamp, search_role string, search_country string,
    raw_json string, loaded_at timestamp, extract_date date
"""
POSTINGS_SCHEMA = f"id bigint, {POSTING_FIELDS_SCHEMA}"

OBSERVATIONS_SCHEMA = """
    id bigint, source string, job_id string, search_role string, search_country string,
    extract_date date, observed_at timestamp
"""

OBSERVATION_KEY_SCHEMA = """
    source string, job_id string, search_country string, search_role string, extract_date date
"""

SEARCH_PAGES_SCHEMA = """
    response_id bigint, search_country string, search_role string, extract_date date,
    run_started_at timestamp, page bigint, http_status int, body string
"""

ARCHIVE_LINES_SCHEMA = """
    line_id bigint, search_country string, search_role string, extract_date date,
    written_at timestamp, line_text string
"""

SEGMENTS_SCHEMA = (
    "load_order bigint, search_country string, search_role string, search_phrase string"
)

DICTIONARY_SCHEMA = "skill string, category string, pattern string"

LABELS_SCHEMA = "kind string, code string, display_label string"

RULES_SCHEMA = """
    rule_id bigint, model_name string, column_name string, test_name string,
    accepted_values array<string>, other_model string, other_column string
"""

SAVED_SEARCHES_SCHEMA = """
    search_id bigint, question string, source string, job_id string, excluded_words string
"""

TABLE_SCHEMAS = {
    "search_pages": SEARCH_PAGES_SCHEMA,
    "archive_lines": ARCHIVE_LINES_SCHEMA,
    "job_postings": POSTINGS_SCHEMA,
    "job_posting_observations": OBSERVATIONS_SCHEMA,
    "exported_postings": POSTINGS_SCHEMA,
    "exported_observations": OBSERVATIONS_SCHEMA,
    "search_segments": SEGMENTS_SCHEMA,
    "skill_dictionary": DICTIONARY_SCHEMA,
    "skill_taxonomy": DICTIONARY_SCHEMA,
    "display_labels": LABELS_SCHEMA,
    "quality_rules": RULES_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
}
