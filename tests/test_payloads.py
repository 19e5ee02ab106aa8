"""Tests for mapping and validating individual archive lines."""

import json
from decimal import Decimal

from jobtide.operators.payloads import validate_lines, map_lines
from jobtide.operators.profiles import payload_field_inventory
from tests.builders import make_df, line, make_posting, values


def test_validation_reports_first_applicable_rejection_reason(spark):
    # The lines are synthetic, and most are intentionally invalid.
    cases = {
        '{"id": 1, "title": "cut of': "malformed",
        '[{"id": 1}]': "malformed",
        '{"id": 1}{"id": 2}': "malformed",
        '{"salary_min": "lots"}': "missing_id",
        '{"id": null}': "missing_id",
        '{"id": 1, "salary_min": "50k", "created": "soon"}': "bad_salary",
        '{"id": 1, "salary_min": "50,000"}': "bad_salary",
        '{"id": 1, "salary_min": ""}': "bad_salary",
        '{"id": 1, "salary_min": "NaN"}': "bad_salary",
        '{"id": 1, "salary_max": true}': "bad_salary",
        '{"id": 1, "salary_max": [1]}': "bad_salary",
        '{"id": 1, "salary_max": 1e11}': "bad_salary",
        '{"id": 1, "salary_max": 9999999999.995}': "bad_salary",
        '{"id": 1, "salary_max": 9999999999.994}': None,
        '{"id": 1, "created": "", "salary_min": 2, "salary_max": 1}': "bad_created",
        '{"id": 1, "created": 20260101}': "bad_created",
        '{"id": 1, "salary_min": 2, "salary_max": "1"}': "salary_range",
        '{"id": 1, "salary_min": 1.004, "salary_max": 1.001}': None,
        '{"id": "", "salary_min": null, "created": null, "company": "not an object"}': None,
    }
    lines = make_df(
        spark, "archive_lines", [line(text) for text in [*cases, "", " \t"]]
    )
    assert dict(values(validate_lines(lines), "line_text", "reason")) == cases


def test_salaries_are_rounded_as_exact_decimals(spark):
    cases = {
        "1.005": "1.01",
        '"2.675"': "2.68",
        "-1.005": "-1.01",
        "0.00499999999999999999": "0",
    }
    payloads = [
        f'{{"id": {n}, "salary_min": {literal}}}' for n, literal in enumerate(cases)
    ]
    mapped_df = map_lines(
        make_df(spark, "archive_lines", list(map(line, payloads))), "feed"
    )
    amounts = [amount for _, amount in values(mapped_df, "job_id", "salary_min")]
    assert amounts == list(map(Decimal, cases.values()))


def test_mapping_uses_line_metadata_and_preserves_raw_text(spark):
    payload = {
        "id": 12345678901234567890,
        "title": " Köln\t",
        "company": None,
        "country": "xx",
    }
    (row,) = map_lines(
        make_df(spark, "archive_lines", [line(payload)]), "feed"
    ).collect()
    assert (row.source, row.job_id, row.country) == (
        "feed",
        "12345678901234567890",
        "de",
    )
    assert (row.job_title, row.company_name, row.created_at) == (" Köln\t", None, None)
    assert json.loads(row.raw_json) == payload


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    postings = make_df(
        spark,
        "job_postings",
        [make_posting(1, raw_json='{"a": 1, "id": "7", "a": null}')],
    )
    inventory = payload_field_inventory(postings)
    assert values(inventory, "field_name", "json_type", "postings", "is_mapped") == [
        ("a", "null", 1, False),
        ("id", "string", 1, True),
    ]
