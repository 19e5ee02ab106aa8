"""Track later versions of postings, which are retained in the archive but not in the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.scale import first_per_key
from jobtide.schemas import POSTING_KEY

# Fields compared to detect changes between versions of a posting.
AUDITED_FIELDS = [
    "job_title",
    "company_name",
    "location",
    "description",
    "salary_min",
    "salary_max",
]


def find_discarded_changes(mapped_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the fields that differ between each catalog row and its latest archived version."""
    values = F.array(*(F.col(name).cast("string") for name in AUDITED_FIELDS))
    latest = first_per_key(
        mapped_lines, POSTING_KEY, [F.desc("extract_date"), F.desc("line_id")]
    )
    versions = latest.select(
        *POSTING_KEY, "line_id", values.alias("archived_value")
    ).join(catalog.select(*POSTING_KEY, values.alias("catalog_value")), POSTING_KEY)
    field_names = F.lit(AUDITED_FIELDS).alias("field_name")
    fields = F.inline(F.arrays_zip(field_names, "catalog_value", "archived_value"))
    is_unchanged = F.col("catalog_value").eqNullSafe(F.col("archived_value"))
    return versions.select("job_id", fields, "line_id").filter(~is_unchanged)


def build_version_history(mapped_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 style history of each posting, with changed fields and validity dates.

    The last line for each date is used. `valid_until` is the start date of the next version, or
    null for the latest one. Descriptions are compared by hash to avoid shuffling the full text.
    """
    lines = mapped_lines.select(
        *POSTING_KEY, "extract_date", "line_id", *AUDITED_FIELDS
    )
    hashed = lines.withColumn("description", F.md5("description"))
    daily_snapshots = first_per_key(
        hashed, [*POSTING_KEY, "extract_date"], [F.desc("line_id")]
    )

    by_date = Window.partitionBy(POSTING_KEY).orderBy("extract_date")
    field_diffs = (
        F.when(~F.lag(name).over(by_date).eqNullSafe(F.col(name)), name)
        for name in AUDITED_FIELDS
    )
    changed_fields = F.when(
        F.row_number().over(by_date) > 1, F.concat_ws(",", *field_diffs)
    )
    versions = daily_snapshots.withColumn("changed_fields", changed_fields)
    return versions.filter(~F.col("changed_fields").eqNullSafe("")).select(
        *POSTING_KEY,
        F.row_number().over(by_date).cast("long").alias("version_no"),
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(by_date).alias("valid_until"),
        "changed_fields",
        "line_id",
    )
