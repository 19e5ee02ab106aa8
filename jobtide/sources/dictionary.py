"""Read and write the skill dictionary as a CSV file that analysts can edit."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_dictionary_csv(dictionary_df: DataFrame, path: str) -> None:
    """Export a dictionary to a new folder, with the header skill,category,pattern."""
    entries_df = dictionary_df.select("skill", "category", "pattern")
    entries_df.write.options(**_CSV_OPTIONS).csv(path)


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary, failing on a header mismatch or a record without exactly three fields.

    An unquoted empty field is read as null, and a quoted empty field as an empty string.
    """
    reader = spark.read.schema(schemas.DICTIONARY_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue="\0"
    )
