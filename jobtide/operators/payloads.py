"""Parse archive lines into typed postings and assign rejection reasons to invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import parse_instant
from jobtide.functions.evaluation import evaluate_once
from jobtide.functions.json_objects import parse_json_object, with_json_object
from jobtide.functions.text import is_blank

# Maps each catalog text column to its payload field path.
TEXT_FIELDS = {
    "job_id": "id",
    "job_title": "title",
    "company_name": "company.display_name",
    "location": "location.display_name",
    "description": "description",
    "currency": "salary_currency",
    "contract_type": "contract_type",
    "category": "category.label",
    "redirect_url": "redirect_url",
}

# Top-level payload fields that map to a catalog column.
MAPPED_FIELDS = [
    *(path.partition(".")[0] for path in TEXT_FIELDS.values()),
    "salary_min",
    "salary_max",
    "created",
]

# Catalog columns derived from an archive line, excluding raw_json.
MAPPED_COLUMNS = """
    source job_id job_title company_name location country description salary_min salary_max
    currency contract_type category redirect_url created_at search_role search_country extract_date
""".split()

# Parse salaries as variants to preserve their exact digits and avoid conversion to double.
_VALIDATED_FIELDS = (
    "id: string, salary_min: variant, salary_max: variant, created: string"
)
_DESCRIPTIVE_FIELDS = """
    title: string, description: string, salary_currency: string, contract_type: string,
    redirect_url: string, company: struct<display_name: string>,
    location: struct<display_name: string>, category: struct<label: string>
"""
_ALL_FIELDS = f"{_VALIDATED_FIELDS}, {_DESCRIPTIVE_FIELDS}"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add `job_id` and a rejection `reason`, which is null for valid lines.

    The reason is the first failed check, in this order: malformed, missing_id, bad_salary,
    bad_created, salary_range.
    """
    validation_columns = {"job_id": F.col("payload.id"), "reason": _rejection_reason()}
    return (
        _parse(lines, _VALIDATED_FIELDS)
        .withColumns(validation_columns)
        .drop("payload", "typed")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its rejection `reason`."""
    return validate_lines(lines).filter(F.col("reason").isNotNull()).drop("job_id")


def map_lines(lines: DataFrame, source: str) -> DataFrame:
    """Flatten each valid line into the catalog columns, keeping the line's metadata columns.

    Text values are unchanged. The country always comes from the search, never the payload.
    """
    return _flatten_payload(
        _parse(lines, _ALL_FIELDS).filter(_rejection_reason().isNull()), source
    )


def map_valid_lines(lines: DataFrame, source: str) -> DataFrame:
    """Flatten already validated lines like `map_lines`, without revalidating or dropping any."""
    payload = parse_json_object(F.col("line_text"), f"struct<{_ALL_FIELDS}>")
    return _flatten_payload(
        _with_typed_fields(lines.withColumn("payload", evaluate_once(payload))), source
    )


def _flatten_payload(valid_lines: DataFrame, source: str) -> DataFrame:
    columns = {
        "source": F.lit(source),
        **{column: F.col(f"payload.{path}") for column, path in TEXT_FIELDS.items()},
        "country": F.col("search_country"),
        "salary_min": F.col("typed.salary_min"),
        "salary_max": F.col("typed.salary_max"),
        "created_at": F.col("typed.created"),
        "raw_json": F.col("line_text"),
    }
    return valid_lines.withColumns(columns).drop("payload", "typed", "line_text")


def _parse(lines: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse non-blank lines into a `payload` struct and a `typed` struct of non-text fields."""
    text = F.col("line_text")
    parsed = with_json_object(
        lines.filter(~is_blank(text)), "payload", text, f"struct<{fields_ddl}>"
    )
    return _with_typed_fields(parsed)


def _with_typed_fields(parsed: DataFrame) -> DataFrame:
    typed_fields = F.struct(
        _raw_field_text("salary_min").try_cast("decimal(12,2)").alias("salary_min"),
        _raw_field_text("salary_max").try_cast("decimal(12,2)").alias("salary_max"),
        parse_instant(_raw_field_text("created")).alias("created"),
    )
    return parsed.withColumn("typed", evaluate_once(typed_fields))


def _raw_field_text(field: str) -> Column:
    return F.col(f"payload.{field}").cast("string")


def _rejection_reason() -> Column:
    def is_unparseable(field: str) -> Column:
        return F.col(f"typed.{field}").isNull() & _raw_field_text(field).isNotNull()

    return (
        F.when(F.col("payload").isNull(), "malformed")
        .when(F.col("payload.id").isNull(), "missing_id")
        .when(is_unparseable("salary_min") | is_unparseable("salary_max"), "bad_salary")
        .when(is_unparseable("created"), "bad_created")
        .when(F.col("typed.salary_min") > F.col("typed.salary_max"), "salary_range")
    )
