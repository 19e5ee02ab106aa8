"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    queries,
    repeats,
)
from jobtide.llm.frames import struct_excluding, read_table
from jobtide.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or classified as low quality.

    Null text counts as short, and duplicate rows get the same result. Unless the labels include
    both good and poor examples, only the count-based heuristics apply.
    """
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster.

    Repeated rows count as duplicates, as do all null and blank texts. Null IDs sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and update `n_chars`.

    Documents reduced to whitespace are dropped, including all copies of a duplicated long text.
    Documents with nothing removed pass through unchanged, even if their text is null or empty.
    """
    other_columns = struct_excluding(docs, "text").alias("row")
    wrapped_df = docs.select(
        "doc_id", "text", F.isnull("text").alias("absent"), other_columns
    )
    is_unchanged = F.size("removed") == 0
    cleaned_text = F.when(~F.col("absent"), F.col("kept").cast("string"))

    def build_output_column(name: str) -> Column:
        if name == "text":
            return cleaned_text
        original = F.col("row")[name]
        return (
            F.when(is_unchanged, original).otherwise(F.length(cleaned_text))
            if name == "n_chars"
            else original
        )

    return (
        repeats.remove_repeats(wrapped_df, whole_characters=True)
        .filter(is_unchanged | cleaned_text.rlike(r"\S"))
        .select(*(build_output_column(name).alias(name) for name in docs.columns))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Null and empty texts never match, and an empty benchmark drops nothing.
    """
    return decontamination.drop_leaks(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, sequence and offset in the sequence.

    Null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    chunks_df = queries.tokenize_documents(docs)
    return packing.pack_pieces(
        chunks_df, queries.SEQUENCE_TOKENS, expected_pieces=docs.count()
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
