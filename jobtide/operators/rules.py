"""Evaluate declarative data quality rules in a single pass.

Each tested table is scanned once, regardless of its number of rules. A row emits one check record
per applicable rule, and a single aggregation by rule and value turns these records into failure
counts. No join is needed, and duplicate values are partially aggregated before the shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from jobtide.operators.scale import collect_bounded, union_all

Relations = Mapping[str, DataFrame]

# Slot for check records from a parent table. The rules in a group use slots starting at 0.
_PARENT_SLOT = -1


class Rule(NamedTuple):
    """A data quality test on one column. Supported tests and what each counts as failures:

    - not_null: rows with a null value.
    - unique: values that occur more than once.
    - accepted_values: distinct values not in the accepted list.
    - relationships: rows whose value has no match in `other_column` of `other_model`.
    - at_most: rows whose value exceeds `other_column` in the same row.

    Nulls pass every test except not_null.
    """

    rule_id: int
    model_name: str
    column_name: str
    test_name: str
    accepted_values: Sequence[str] | None = None
    other_model: str | None = None
    other_column: str | None = None

    def can_run(self, relations: Relations) -> bool:
        """Return whether the test is supported and its models, columns and arguments are valid."""
        column_type = _column_type(relations, self.model_name, self.column_name)
        match self.test_name:
            case _ if column_type is None:
                return False
            case "not_null" | "unique":
                return True
            case "accepted_values":
                return self.accepted_values is not None
            case "relationships":
                return (
                    _column_type(relations, self.other_model, self.other_column)
                    is not None
                )
            case "at_most":
                upper_bound_type = _column_type(
                    relations, self.model_name, self.other_column
                )
                return _are_types_comparable(column_type, upper_bound_type)
        return False


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the rules table to the driver. It is configuration data and must be small."""
    return [
        Rule(*row)
        for row in collect_bounded(rules_df.select(*Rule._fields), "quality rules")
    ]


def count_failures(
    rules: Sequence[Rule],
    relations: Relations,
    parent_relations: Relations | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count `failures` per `rule_id`, omitting rules that pass. All rules must be runnable.

    Relationship tests look up parent tables in `parent_relations`, which defaults to `relations`.
    Each combination of values in the `within` columns is tested independently.
    """
    rule_groups = _group_rules(rules)
    check_records = _build_check_records(
        rule_groups, relations, parent_relations or relations, within
    )
    slots = range(max(map(len, rule_groups), default=1))
    value_counts = check_records.groupBy(*within, "family", "value").agg(
        F.array(*(F.count_if(F.col("slot") == slot) for slot in slots)).alias("rows"),
        F.max(F.col("slot") == _PARENT_SLOT).alias("has_parent"),
    )
    rule_ids_json = json.dumps(
        [[rule.rule_id for rule in group] for group in rule_groups]
    )
    rule_ids = F.from_json(F.lit(rule_ids_json), "array<array<bigint>>")[
        F.col("family")
    ].alias("rule_id")
    rule_counts = value_counts.filter(~F.col("has_parent")).select(
        *within, rule_ids, "rows"
    )
    rule_counts = rule_counts.select(*within, F.inline(F.arrays_zip("rule_id", "rows")))

    def is_test_type(test_name: str) -> Column:
        return F.col("rule_id").isin(
            [rule.rule_id for rule in rules if rule.test_name == test_name]
        )

    failures = (
        F.when(is_test_type("unique"), (F.col("rows") > 1).cast("long"))
        .when(is_test_type("accepted_values"), 1)
        .otherwise(F.col("rows"))
    )
    violations = rule_counts.withColumn("failures", failures).filter(
        F.col("failures") > 0
    )
    return violations.groupBy(*within, "rule_id").agg(
        F.sum("failures").alias("failures")
    )


def quality_report(rules_df: DataFrame, relations: Relations) -> DataFrame:
    """Return each rule's failure count and status: 'pass', 'fail', or 'error' if it cannot run."""
    rules = read_rules(rules_df)
    invalid_rule_ids = [rule.rule_id for rule in rules if not rule.can_run(relations)]
    failure_counts = count_failures(
        [rule for rule in rules if rule.rule_id not in invalid_rule_ids], relations
    )
    failures = F.when(
        ~F.col("rule_id").isin(invalid_rule_ids), F.coalesce("failures", F.lit(0))
    )
    status = F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    return rules_df.join(failure_counts, "rule_id", "left").select(
        "rule_id",
        "model_name",
        "column_name",
        "test_name",
        failures.alias("failures"),
        status.alias("status"),
    )


def _group_rules(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Group relationship rules by parent column so they share its check records.

    Every other rule gets its own group.
    """
    rule_groups = defaultdict(list)
    for index, rule in enumerate(rules):
        is_relationship = rule.test_name == "relationships"
        rule_groups[
            (rule.other_model, rule.other_column) if is_relationship else index
        ].append(rule)
    return list(rule_groups.values())


def _build_check_records(
    rule_groups: list[list[Rule]],
    relations: Relations,
    parent_relations: Relations,
    within: Sequence[str],
) -> DataFrame:
    """Build check records from the tested tables and the parent tables they reference."""
    structs_by_table = defaultdict(list)
    for group_index, rules in enumerate(rule_groups):
        for slot, rule in enumerate(rules):
            structs_by_table[relations[rule.model_name]].append(
                _check_record_struct(group_index, slot, *_failure_candidates(rule))
            )
        if rules[0].test_name == "relationships":
            parent_df = parent_relations[rules[0].other_model]
            parent_key = F.col(rules[0].other_column)
            structs_by_table[parent_df].append(
                _check_record_struct(
                    group_index, _PARENT_SLOT, parent_key.isNotNull(), parent_key
                )
            )
    if not structs_by_table:
        null_struct = F.lit(None).cast("struct<family: int, slot: int, value: string>")
        structs_by_table[next(iter(relations.values())).limit(0)].append(null_struct)
    scans = (
        df.select(*within, F.inline(F.array(*structs)))
        for df, structs in structs_by_table.items()
    )
    return union_all(scans).dropna(subset="family")


def _failure_candidates(rule: Rule) -> tuple[Column, Column]:
    """Return a predicate for rows that may fail the rule, and the value to group them by."""
    column = F.col(rule.column_name)
    match rule.test_name:
        case "not_null":
            return column.isNull(), F.lit(None)
        case "at_most":
            return column > F.col(rule.other_column), F.lit(None)
        case "accepted_values":
            accepted = [value for value in rule.accepted_values if value is not None]
            return column.isNotNull() & ~column.cast("string").isin(accepted), column
    return column.isNotNull(), column


def _check_record_struct(
    group_index: int, slot: int, condition: Column, value: Column
) -> Column:
    fields = F.lit(group_index).alias("family"), F.lit(slot).alias("slot")
    return F.when(condition, F.struct(*fields, value.cast("string").alias("value")))


def _column_type(
    relations: Relations, model: str | None, column: str | None
) -> DataType | None:
    if model in relations and column in relations[model].columns:
        return relations[model].schema[column].dataType
    return None


def _are_types_comparable(left: DataType, right: DataType | None) -> bool:
    type_families = (NumericType, DateType | TimestampType)
    return left == right or any(
        isinstance(left, f) and isinstance(right, f) for f in type_families
    )
