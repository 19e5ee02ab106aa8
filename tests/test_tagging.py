"""Tests for skill tagging against a brute-force reference, and for dictionary loading."""

import random
import re

import pytest

from jobtide.operators.groups import fingerprint
from jobtide.operators.tagging import tag_postings
from jobtide.plans.dictionary import load_dictionary
from jobtide.queries import models, models_sql
from jobtide.sources.dictionary import write_dictionary_csv
from jobtide.sources.tables import Tables
from tests.builders import make_df, make_posting, seen, skill, values, write_tables
from tests.compare import assert_same_rows, run_sql


def matches(description: str | None, pattern: str) -> bool:
    if not (description or "").strip(" "):
        return False
    text = re.sub("[^a-z0-9]+", " ", description.strip(" ").lower())
    regex = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern.lower())
    return re.search(f" {regex} ", f" {text} ") is not None


def collect_skill_tags(spark, descriptions, patterns, **options) -> list[tuple]:
    postings = [
        make_posting(n, description=text) for n, text in enumerate(descriptions)
    ]
    dictionary_df = make_df(spark, "skill_dictionary", list(map(skill, patterns)))
    tags_df = tag_postings(
        fingerprint(make_df(spark, "job_postings", postings)), dictionary_df, **options
    )
    return values(tags_df, "job_id", "skill")


def generate_texts_and_patterns() -> tuple[list[str | None], set[str]]:
    rng = random.Random(7)

    def random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    descriptions = [None, *(random_string("aabB  -ü", 12) for _ in range(150))]
    return descriptions, {random_string("aaabB  %_+", 5) for _ in range(400)}


def assert_equals_brute_force(spark):
    descriptions, patterns = generate_texts_and_patterns()
    expected = [
        (str(n), p)
        for n, text in enumerate(descriptions)
        for p in patterns
        if matches(text, p)
    ]
    assert len(expected) > 1000
    assert collect_skill_tags(spark, descriptions, patterns) == sorted(expected)


def test_tagging_with_broadcast_dictionary_matches_brute_force(spark):
    assert_equals_brute_force(spark)


def test_tagging_with_shuffled_dictionary_matches_brute_force(spark, nothing_fits):
    assert_equals_brute_force(spark)


def test_posting_group_is_counted_once_per_skill_for_any_pattern(spark, tmp_path):
    descriptions, patterns = generate_texts_and_patterns()
    variants = [
        template.format(text)
        for text in descriptions
        for template in ("{}", "-{}", "{}.", "({})")
    ]
    data_dir = write_tables(
        tmp_path,
        job_postings=[
            make_posting(n, description=text) for n, text in enumerate(variants)
        ],
        job_posting_observations=[seen(n) for n in range(len(variants))],
        skill_dictionary=list(map(skill, patterns)),
    )
    facts = models.skill_demand_daily(spark, data_dir).toArrow()
    assert_same_rows(facts, run_sql(models_sql.SKILL_DEMAND_DAILY, data_dir))


def test_only_whole_phrases_match(spark):
    text = "JavaScript, NoSQL, C++ and Power-BI; deep machine\nlearning"
    patterns = [
        "java",
        "sql",
        "c++",
        "Power BI",
        "power_bi",
        "machine learning",
        "deep % learning",
    ]
    assert [name for _, name in collect_skill_tags(spark, [text], patterns)] == sorted(
        patterns[3:]
    )


def test_matches_at_end_of_long_text_without_wildcard_backtracking(spark):
    text = "a b " * 100_000 + "spark"
    assert collect_skill_tags(spark, [text], ["spark", "a b%a%b%a%z"]) == [
        ("0", "spark")
    ]


def test_with_markers_adds_one_marker_row_per_posting(spark):
    assert collect_skill_tags(
        spark, ["sql sql", "nothing", None], ["sql"], with_markers=True
    ) == [
        ("0", None),
        ("0", "sql"),
        ("1", None),
        ("2", None),
    ]


def test_dictionary_csv_round_trip_is_lossless(spark, tmp_path):
    names = [
        'a,"b"',
        " padded ",
        "",
        "back\\slash\\",
        "#hash",
        "two\nlines",
        "Größe",
        "skill",
    ]
    names += ["two\r\nlines", "carriage\rreturn", '"', '""', "\ttab", "null"]
    entries = [
        skill(name, category="category" if name == "skill" else "bi") for name in names
    ]
    dictionary_df = make_df(spark, "skill_dictionary", entries)
    write_dictionary_csv(dictionary_df, f"{tmp_path}/csv")
    load_dictionary(spark, f"{tmp_path}/csv", str(tmp_path))
    assert values(Tables(spark, str(tmp_path)).dictionary) == values(dictionary_df)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("skill,category,pattern\nsql,bi,sql\nsql,bi,other\n", "1 repeated"),
        ("skill,category,pattern\nsql,,sql\n", "1 incomplete"),
        ("skill,category,pattern\nsql,bi\n", "MALFORMED"),
        ("skill,pattern,category\nsql,sql,bi\n", "header"),
    ],
)
def test_invalid_csv_leaves_dictionary_unchanged(spark, tmp_path, content, complaint):
    csv_path = tmp_path / "skills.csv"
    csv_path.write_text("skill,category,pattern\nspark,big_data,spark\n")
    load_dictionary(spark, str(csv_path), str(tmp_path))
    csv_path.write_text(content)
    with pytest.raises(Exception, match=complaint):
        load_dictionary(spark, str(csv_path), str(tmp_path))
    assert values(Tables(spark, str(tmp_path)).dictionary) == [
        ("spark", "big_data", "spark")
    ]
