"""Strict parsing of text that should contain exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import evaluate_once, bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object, of any schema. Duplicate keys are allowed.

    from_json ignores trailing content after the first value. To detect it, the text is wrapped in
    an array and followed by a sentinel, and the parser must find exactly those two elements. The
    sentinel is the hash of the text, so the input cannot forge it.
    """
    sentinel = F.xxhash64(text).cast("string")
    json_array = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))

    def has_valid_sentinel(elements: Column) -> Column:
        return (F.size(elements) == 2) & (F.get(elements, 1)["seal"] == sentinel)

    is_valid = bind_once(
        F.from_json(json_array, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS),
        has_valid_sentinel,
    )
    return F.coalesce(
        F.btrim(text, F.lit(" \t\r\n")).startswith("{") & is_valid, F.lit(False)
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct or map. Fields with an unexpected type become null."""
    return F.coalesce(
        *(
            F.from_json(value, schema, _STRICT_JSON_OPTIONS)
            for value in (text, F.lit("{}"))
        )
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add a column parsed by `parse_json_object`, null unless `text` is exactly one JSON object."""
    parsed = F.when(is_json_object(text), parse_json_object(text, schema))
    return df.withColumn(output_col, evaluate_once(parsed))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in json_types.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(lookup, variant_type), F.lit("number"))
