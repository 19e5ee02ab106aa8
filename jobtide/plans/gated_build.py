"""Build and test the models layer by layer, so that bad data does not propagate downstream.

Each source is tested independently, and a failure in one does not block the others. All sources
still share one pass per model, because no model combines rows from different sources.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators import demand, tagging
from jobtide.operators.groups import build_posting_groups
from jobtide.operators.rules import Relations, Rule, count_failures
from jobtide.operators.scale import collect_bounded, union_with_label, union_all
from jobtide.plans.models import (
    MODEL_DEPENDENCIES,
    TAGGED_POSTINGS,
    VIEWS,
    build_observation_models,
    staged,
    summarize_observed_postings,
)
from jobtide.plans.parallel import run_concurrently
from jobtide.sources.raw_store import CATALOG_TABLE, LOG_TABLE
from jobtide.sources.scratch import materialize
from jobtide.sources.stored import replace_partitions

OUTCOME_SCHEMA = "source string, model_name string, status string, failed_rules bigint, row_count bigint"


class BuildOutcome(NamedTuple):
    """The result for one source in one input or model: 'passed', 'failed' or 'skipped'."""

    source: str
    model_name: str
    status: str
    failed_rules: int | None = None
    row_count: int | None = None


def _build_text_layer(built: Relations) -> Relations:
    tagged = tagging.tagged_postings(built["stage_postings"], built["skill_dictionary"])
    tagged = materialize(tagged)
    return {
        TAGGED_POSTINGS: tagged,
        "posting_groups": build_posting_groups(tagged),
        "posting_skills": tagging.build_posting_skills(tagged),
    }


def _build_observation_layer(built: Relations) -> Relations:
    observed = materialize(
        summarize_observed_postings(built["stage_observations"], built[TAGGED_POSTINGS])
    )
    return build_observation_models(observed, built["skill_dictionary"])


def _build_aggregate_layer(built: Relations) -> Relations:
    return {
        "segment_skill_demand": demand.segment_skill_demand(built["skill_demand_daily"])
    }


def _build_reporting_layer(built: Relations) -> Relations:
    return {
        "deduped_skill_demand": demand.deduped_skill_demand(
            built["segment_skill_demand"]
        )
    }


# Each layer defines its models from the tested upstream layers. The tagged postings are an
# intermediate result, tested indirectly through `posting_groups` and `posting_skills`.
LAYERS = (
    staged,
    _build_text_layer,
    _build_observation_layer,
    _build_aggregate_layer,
    _build_reporting_layer,
)


def build_with_test_gate(
    inputs: Relations, rules: Sequence[Rule], folder: str
) -> list[BuildOutcome]:
    """Build and test each model for the sources that passed in all of its dependencies.

    The tables in `folder` are partitioned by source, and a skipped source keeps its existing rows.
    """
    spark = inputs[CATALOG_TABLE].sparkSession
    sources_df = (
        inputs[CATALOG_TABLE]
        .select("source")
        .union(inputs[LOG_TABLE].select("source"))
        .distinct()
    )
    sources = sorted(
        row.source for row in collect_bounded(sources_df.dropna(), "sources")
    )
    parents = _build_parent_relations(inputs, rules)
    outcomes = _test_relations(inputs, dict.fromkeys(inputs, sources), rules, parents)

    def get_passing_sources(*names: str) -> list[str]:
        passed = {(o.source, o.model_name) for o in outcomes if o.status == "passed"}
        return [
            source
            for source in sources
            if all((source, name) in passed for name in names)
        ]

    built = dict(inputs)
    for build_layer in LAYERS:
        validated = {
            name: _filter_by_sources(built[name], get_passing_sources(name))
            for name in built.keys() - {TAGGED_POSTINGS}
        }
        models = build_layer(built | validated)
        ready_sources = {
            name: get_passing_sources(*MODEL_DEPENDENCIES[name])
            for name in models
            if name != TAGGED_POSTINGS
        }
        writes = [
            partial(_materialize_model, name, models[name], ready_sources[name], folder)
            for name in ready_sources
        ]
        built.update(models)
        built.update(zip(ready_sources, run_concurrently(spark, writes), strict=True))
        outcomes += _test_relations(built, ready_sources, rules, parents)
        for name in ready_sources:
            outcomes += [
                BuildOutcome(s, name, "skipped")
                for s in sources
                if s not in ready_sources[name]
            ]
    return outcomes


def _build_parent_relations(inputs: Relations, rules: Sequence[Rule]) -> Relations:
    """Build the parent relations referenced by the rules from the unfiltered inputs.

    The gated build may have skipped a parent, or not built it yet, when a rule needs it.
    """
    parent_names = {rule.other_model for rule in rules}.intersection(
        [*inputs, *MODEL_DEPENDENCIES]
    )
    relations = dict(inputs)
    for build_layer in LAYERS:
        if not parent_names.issubset(relations):
            relations.update(build_layer(relations))
    return {name: relations[name] for name in parent_names}


def _filter_by_sources(rows: DataFrame, sources: list[str]) -> DataFrame:
    """Filter to the given sources. The shared dictionary has no source column and is not filtered."""
    return (
        rows.filter(F.col("source").isin(sources)) if "source" in rows.columns else rows
    )


def _ensure_source_column(rows: DataFrame, sources: list[str]) -> DataFrame:
    if "source" in rows.columns:
        return _filter_by_sources(rows, sources)
    return rows.withColumn("source", F.explode(F.lit(sources).cast("array<string>")))


def _materialize_model(
    name: str, rows: DataFrame, sources: list[str], folder: str
) -> DataFrame:
    rows = _filter_by_sources(rows, sources)
    if name in VIEWS or not sources:
        return rows
    path = f"{folder}/{name}.parquet"
    replace_partitions(rows, path, "source", even_if_empty=sources)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return _filter_by_sources(stored, sources).select(rows.columns)


def _test_relations(
    built: Relations,
    sources: Mapping[str, list[str]],
    rules: Sequence[Rule],
    parents: Relations,
) -> list[BuildOutcome]:
    """Count rows and evaluate rules per source for the named relations, in one job."""
    all_sources = sorted(set().union(*sources.values()))
    if not all_sources:
        return []
    relations = {
        name: _ensure_source_column(built[name], sources[name]) for name in sources
    }
    applicable_rules = [rule for rule in rules if rule.model_name in relations]
    runnable_rules = [
        rule for rule in applicable_rules if rule.can_run({**parents, **built})
    ]

    scoped_parents = {
        name: _ensure_source_column(df, all_sources) for name, df in parents.items()
    }
    failures = count_failures(
        runnable_rules, relations, scoped_parents, within=["source"]
    )
    labeled_df = union_with_label(
        "model_name", {name: df.select("source") for name, df in relations.items()}
    )
    counts_df = labeled_df.groupBy("source", "model_name").count()
    results = collect_bounded(union_all([failures, counts_df]), "test results")
    failure_keys = {(row.source, row.rule_id) for row in results}
    row_counts = {(row.source, row.model_name): row["count"] for row in results}

    def get_outcome(source: str, name: str) -> BuildOutcome:
        failed_count = sum(
            rule not in runnable_rules or (source, rule.rule_id) in failure_keys
            for rule in applicable_rules
            if rule.model_name == name
        )
        status = "failed" if failed_count else "passed"
        return BuildOutcome(
            source, name, status, failed_count, row_counts.get((source, name), 0)
        )

    return [get_outcome(source, name) for name in sources for source in sources[name]]
