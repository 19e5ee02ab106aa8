"""Tests for data quality rules, freshness checks and the gated model build."""

import pytest

from jobtide import defaults
from jobtide.operators.checks import freshness
from jobtide.operators.rules import Rule, quality_report, read_rules
from jobtide.plans.gated_build import build_with_test_gate
from jobtide.plans.models import MODEL_DEPENDENCIES, get_model_inputs
from jobtide.queries import models, quality
from jobtide.queries.models_sql import STORED_TABLES, VIEWS
from jobtide.queries.quality_sql import RULE_FAILURES
from jobtide.schemas import RULES_SCHEMA
from jobtide.sources.tables import Tables, create_literal_df
from tests.builders import at, make_df, make_posting, seen, skill, values, write_tables
from tests.compare import connect


def build_model_database(data_dir: str, source_pattern: str = "%"):
    """Return a database with all models built from the sources that match the LIKE pattern."""
    database = connect(data_dir)
    for table in ("job_postings", "job_posting_observations"):
        database.execute(
            f"CREATE TABLE own_{table} AS FROM {table} WHERE source LIKE '{source_pattern}'"
        )
        database.execute(f"CREATE OR REPLACE VIEW {table} AS FROM own_{table}")
    for name, statement in (VIEWS | STORED_TABLES).items():
        database.execute(f"CREATE TABLE {name} AS {statement}")
    return database


def size(database, statement: str) -> int:
    return database.sql(f"SELECT count(*) FROM ({statement})").fetchall()[0][0]


def failures(database, rule: Rule) -> int:
    return size(database, RULE_FAILURES[rule.test_name].format(**rule._asdict()))


def test_each_rule_type_detects_seeded_violations(spark):
    rows = [
        ("a", 1, 2),
        ("a", 3, 2),
        ("a", None, 2),
        ("A", 2, 2),
        ("b", 9, None),
        (None, 0, 0),
    ] * 2
    relations = {
        "child": create_literal_df(
            spark, rows + [("c", 5, 4)], "code string, n int, bound bigint"
        ),
        "parent": create_literal_df(
            spark, [("b",), ("b",), ("z",), (None,)], "code string"
        ),
    }
    cases = [
        (("child", "code", "not_null"), 2),
        (("child", "code", "unique"), 3),
        (("child", "code", "accepted_values", ["b", "c", None]), 2),
        (("parent", "code", "accepted_values", []), 2),
        (("child", "code", "relationships", None, "parent", "code"), 9),
        (("parent", "code", "relationships", None, "parent", "code"), 0),
        (("child", "n", "at_most", None, None, "bound"), 3),
        (("nowhere", "code", "not_null"), None),
        (("child", "CODE", "not_null"), None),
        (("child", "code", "looks_nice"), None),
        (("child", "code", "accepted_values"), None),
        (("child", "code", "relationships", None, None, "code"), None),
        (("child", "code", "relationships", None, "parent", "n"), None),
        (("child", "n", "at_most"), None),
        (("child", "n", "at_most", None, None, "code"), None),
    ]
    rules = create_literal_df(
        spark, [Rule(n, *rule) for n, (rule, _) in enumerate(cases)], RULES_SCHEMA
    )
    statuses = {None: "error", 0: "pass"}
    assert values(
        quality_report(rules, relations), "rule_id", "failures", "status"
    ) == [(n, count, statuses.get(count, "fail")) for n, (_, count) in enumerate(cases)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_quality_report_matches_per_rule_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    database = build_model_database(data_dir)
    rules = read_rules(Tables(spark, data_dir)["quality_rules"])
    expected = {rule.rule_id: failures(database, rule) for rule in rules}
    assert any(expected.values())
    assert (
        dict(values(quality.quality_report(spark, data_dir), "rule_id", "failures"))
        == expected
    )


def test_default_rules_match_sample_rules(spark, sample_dir):
    def normalize_rules(rules: list[Rule]) -> set[tuple]:
        return {
            (*rule[1:4], frozenset(rule.accepted_values or ()), *rule[5:])
            for rule in rules
        }

    sample_rules = read_rules(Tables(spark, sample_dir)["quality_rules"])
    assert normalize_rules(defaults.build_default_rules()) == normalize_rules(
        sample_rules
    )


def test_freshness_thresholds_are_exclusive(spark):
    ages = [-1, 24, 24.001, 48, 48.001]
    observations = make_df(
        spark, "job_posting_observations", [seen(1, observed_at=at(1, 0)), seen(1, -5)]
    )
    outcomes = freshness(observations, "observed_at", [at(1, hours) for hours in ages])
    statuses = ["pass", "pass", "warn", "warn", "error"]
    assert values(outcomes, "age_hours", "status") == list(zip(ages, statuses))


def test_gated_build_matches_per_source_sql_builds(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    rules = read_rules(tables["quality_rules"])
    dependencies = dict.fromkeys(get_model_inputs(tables), ()) | MODEL_DEPENDENCIES
    expected = {}
    for (source,) in values(tables.observations.select("source").distinct()):
        database = build_model_database(sample_dir, source)
        for name, parents in dependencies.items():
            if any(expected[source, parent][0] != "passed" for parent in parents):
                expected[source, name] = ("skipped", None, None)
                continue
            failed_rule_count = sum(
                failures(database, r) > 0 for r in rules if r.model_name == name
            )
            status = "failed" if failed_rule_count else "passed"
            expected[source, name] = (
                status,
                failed_rule_count,
                size(database, f"FROM {name}"),
            )

    outcomes = values(models.build_with_test_gate(spark, sample_dir))
    assert outcomes == sorted((*node, *outcome) for node, outcome in expected.items())
    assert {outcome[2] for outcome in outcomes} == {"passed", "failed", "skipped"}


def test_invalid_rule_fails_its_node_and_rules_can_reference_skipped_models(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, job_postings=[make_posting(1)], job_posting_observations=[seen(1)]
    )
    rules = [
        Rule(1, "job_postings", "no_such_column", "not_null"),
        Rule(
            2,
            "stage_observations",
            "job_id",
            "relationships",
            None,
            "posting_groups",
            "job_id",
        ),
        Rule(3, "no_such_model", "job_id", "not_null"),
    ]
    outcomes = build_with_test_gate(
        get_model_inputs(Tables(spark, data_dir)), rules, f"{data_dir}/models"
    )
    assert [outcome[1:] for outcome in outcomes if outcome.status != "skipped"] == [
        ("job_postings", "failed", 1, 1),
        ("job_posting_observations", "passed", 0, 1),
        ("skill_dictionary", "passed", 0, 0),
        ("stage_observations", "passed", 0, 1),
    ]
    assert len(outcomes) == 12 and not (tmp_path / "models").exists()


def test_rebuild_preserves_skipped_sources_and_overwrites_built_sources(
    spark, tmp_path
):
    def run_build(name: str, postings: list[dict]) -> dict:
        data_dir = write_tables(
            tmp_path / name,
            job_postings=postings,
            job_posting_observations=[
                seen(p["job_id"], source=p["source"]) for p in postings
            ],
            skill_dictionary=[skill("sql")],
        )
        rules = [Rule(1, "stage_postings", "job_title", "not_null")]
        outcomes = build_with_test_gate(
            get_model_inputs(Tables(spark, data_dir)), rules, str(tmp_path)
        )
        return {
            o.source: o.status for o in outcomes if o.model_name == "skill_demand_daily"
        }

    run_build(
        "first",
        [
            make_posting(1, source=source, description="sql")
            for source in ("a/1", "b", "c")
        ],
    )
    statuses = run_build(
        "second",
        [
            make_posting(1, source="a/1", description="no skill any more"),
            *(
                make_posting(n, source="b", description="sql", job_title=" ")
                for n in (1, 2)
            ),
            *(make_posting(n, source="c", description="sql") for n in (1, 2, 3)),
        ],
    )
    assert statuses == {"a/1": "passed", "b": "skipped", "c": "passed"}
    stored_df = spark.read.parquet(f"{tmp_path}/skill_demand_daily.parquet")
    assert values(stored_df, "source", "posting_count") == [("b", 1), ("c", 3)]
