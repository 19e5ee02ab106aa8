"""Tests that compare the column functions with plain Python equivalents."""

import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.functions import dates, numbers, text
from jobtide.functions.json_objects import with_json_object
from jobtide.sources.tables import create_literal_df

EDGE_CASE_TEXT = st.text("aZ09 \t\n\xa0_-+ßÖİıKΣ工🙂", max_size=12)


def create_indexed_df(spark, inputs, data_type="string"):
    return create_literal_df(spark, enumerate(inputs), f"n int, value {data_type}")


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    results = (
        create_indexed_df(spark, inputs, data_type)
        .orderBy("n")
        .select(function(F.col("value")))
    )
    return results.toArrow().column(0).to_pylist()


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT, min_size=50))
def test_tokenization_and_word_count_match_python(spark, inputs):
    expected = [re.sub("[^a-z0-9]+", " ", value.lower()).split() for value in inputs]
    assert [text.tokenize_query(value) for value in inputs] == expected
    assert (
        apply_column_function(spark, lambda v: text.words(text.normalize(v)), inputs)
        == expected
    )
    assert apply_column_function(
        spark, lambda v: text.word_count(text.normalize(v)), inputs
    ) == [len(tokens) for tokens in expected]


def test_normalize_does_not_fold_accents(spark):
    inputs = ["Müller & Söhne", "C++", "工程师", None]
    assert apply_column_function(spark, text.normalize, inputs) == [
        "m ller s hne",
        "c",
        "",
        "",
    ]


def test_trim_to_null_strips_only_spaces(spark):
    inputs = ["  a b ", "   ", "", "\t", "\xa0a\n", None]
    assert apply_column_function(spark, text.trim_to_null, inputs) == [
        "a b",
        None,
        None,
        "\t",
        "\xa0a\n",
        None,
    ]


def test_title_case_matches_python(spark):
    inputs = ["b2b sales", "POWER bi", "q++x", "o'neil", "über🙂all", "", " a  b"]
    assert apply_column_function(spark, text.title_case, inputs) == [
        value.title() for value in inputs
    ]


def test_substring_search_is_literal_and_case_insensitive(spark):
    inputs = ["Hauptstraße", "100% remote", "1000 remote", None]

    def match_substring(substring):
        return apply_column_function(
            spark, lambda value: text.contains_ignoring_case(value, substring), inputs
        )

    assert match_substring("STRASSE") == [True, False, False, False]
    assert match_substring("100%") == [False, True, False, False]


def test_ratios_round_half_up_exactly(spark):
    pairs = [(a, b) for a in (0, 1, 17, 201, 10**12 + 5) for b in (1, 3, 8, 200, 1000)]
    df = create_literal_df(spark, [*pairs, (1, 0)], "a bigint, b bigint")
    actual = [
        row[0] for row in df.select(numbers.ratio_half_up(df.a, df.b, 2)).collect()
    ]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert actual == [*map(float, expected), None]


def test_scaled_doubles_round_half_to_even(spark):
    inputs = [17 / 8, 19 / 8, 1.015]
    results = apply_column_function(
        spark, lambda value: numbers.round_half_even(value, 2), inputs, "double"
    )
    assert results == [2.12, 2.38, 1.01]


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_timestamp_parsing_is_independent_of_session_time_zone(spark, far_from_utc):
    inputs = [
        "2026-06-03T23:30:00-02:00",
        "2026-06-03T23:30:00",
        "2026-06-03 23:30:00.25Z",
        "2026-06-03T23:30:00,5+0530",
        "2026-06-03T23:30Z",
        "20260603T233000Z",
        "20260101T1030Z",
        "20260101T10+0130",
        "2026-01-01T10Z",
        "2026-01-01T10",
        "1969-12-31T23:59:59.5Z",
    ]
    parsed = [dt.datetime.fromisoformat(value) for value in inputs]
    expected = [
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
        for timestamp in parsed
    ]
    assert apply_column_function(spark, dates.parse_instant, inputs) == expected
    assert apply_column_function(
        spark, lambda value: dates.utc_date(dates.parse_instant(value)), inputs
    ) == [timestamp.astimezone(dt.UTC).date() for timestamp in expected]


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "soon",
        "now",
        "2026",
        "2026-06-03",
        "10:00:00",
        "2026-02-30T10:00:00Z",
        None,
    ]
    inputs += [
        "2026-06-03T25:00:00",
        "2026-06-03T10:00:00 Europe/Paris",
        "2026-06-03T10:00:00Z\n",
    ]
    assert apply_column_function(spark, dates.parse_instant, inputs) == [None] * len(
        inputs
    )


def test_only_a_single_complete_json_object_parses(spark):
    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate, parse_constant=int), dict)
        except ValueError:
            return False

    # The inputs are synthetic, and most are intentionally malformed.
    doc = '{"id": "a\\"b", "pay": 1.5e3, "company": {"name": "Ä"}, "more": [null, {"x": true}]}'
    rng = random.Random(1)
    inputs = [doc[:n] for n in range(len(doc) + 1)] + [doc[n:] for n in range(len(doc))]
    for _ in range(3000):
        offset = rng.randrange(len(doc))
        length = rng.randrange(3)
        inputs.append(
            doc[:offset] + rng.choice(["", *'"{}[],:\\\t0x']) + doc[offset + length :]
        )
    inputs += [doc * 2, f"{doc},{doc}", f"[{doc}]", f" {doc}\r", f"{doc} x", "null"]
    inputs += [
        "{'id': 1}",
        '{"pay": NaN}',
        '{"company": "text"}',
        '{"id": 1, "id": 2}',
        '"{}"',
    ]
    inputs += [
        '{"id":2}],"x":[3',
        '{"id":2},{"seal":"1"}]',
        '{"seal":[1]}',
        '{"id":2}]',
        "[]",
    ]
    inputs += ['{"id":3,"company":"Acme","x":1,"x":2}', '{"pay":{"a":1,"a":2}}']
    tokens = [*"{}[],:1 ", '"id"', '"seal"', '{"id":1}', '{"company":', "null"]
    inputs += ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(6000)]

    schema = "struct<id: string, pay: variant, company: struct<name: string>>"
    parsed = with_json_object(
        create_indexed_df(spark, inputs), "object", F.col("value"), schema
    )
    results = parsed.select("value", F.col("object").isNotNull()).collect()
    assert [
        candidate
        for candidate, is_parsed in results
        if is_parsed != is_json_object(candidate)
    ] == []
