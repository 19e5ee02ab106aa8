"""Map codes to the display labels used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import title_case

_CODE_COLUMNS = {
    "country": "search_country",
    "role": "search_role",
    "category": "category",
    "skill": "skill",
}


def with_labels(df: DataFrame, labels: DataFrame, *kinds: str) -> DataFrame:
    """Add `<kind>_label` for each kind. Missing labels are null; skills fall back to title case."""
    for kind in kinds:
        code_column = _CODE_COLUMNS[kind]
        label_lookup = labels.filter(F.col("kind") == kind).select(
            F.col("code").alias(code_column),
            F.col("display_label").alias(f"{kind}_label"),
        )
        df = df.join(label_lookup, code_column, "left")
    if "skill" in kinds:
        df = df.withColumn(
            "skill_label", F.coalesce("skill_label", title_case("skill"))
        )
    return df
