"""Validate and load an edited skill dictionary."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.defaults import CATEGORIES
from jobtide.functions.keys import any_null
from jobtide.operators.tagging import pattern_usable
from jobtide.sources.dictionary import read_dictionary_csv
from jobtide.sources.stored import replace_table


def load_dictionary(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    categories: Iterable[str] = CATEGORIES,
) -> DataFrame:
    """Overwrite the dictionary table in `folder` from a CSV file and return its entries.

    A missing value or a duplicate skill raises ValueError and leaves the table unchanged. Entries
    with an unknown category, or a pattern that can never match, are loaded but flagged.
    """
    entries = read_dictionary_csv(spark, csv_path)
    incomplete_count, duplicate_count = entries.agg(
        F.count_if(any_null(entries.columns)),
        F.count("skill") - F.count_distinct("skill"),
    ).first()
    if incomplete_count or duplicate_count:
        raise ValueError(
            f"{csv_path}: {incomplete_count} incomplete entries, {duplicate_count} repeated skills"
        )
    flags = {
        "category_accepted": F.col("category").isin(*categories),
        "pattern_usable": pattern_usable("pattern"),
    }
    return replace_table(entries, folder, "skill_dictionary").withColumns(flags)
