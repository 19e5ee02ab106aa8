"""Discover skills missing from the dictionary, using the contexts in which known skills appear."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import normalize, words
from jobtide.operators.scale import collect_bounded, lookup_join, top_n
from jobtide.sources.scratch import materialize

# Smoothing pseudocounts that keep rare contexts and terms from scoring highly by chance.
_CONTEXT_PRIOR = 5
_TERM_PRIOR = 2


def discover_skills(
    postings_df: DataFrame, dictionary_df: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the top candidate skills not in the dictionary, with their scores and posting counts.

    A *context* is the word before or after a token, with all known words mapped to one placeholder.
    Its weight is the fraction of its occurrences in which the token is a known word, and a term's
    score is the mean weight of its contexts. Duplicate descriptions count once towards the score.
    """
    known_words_df = dictionary_df.select(
        F.explode(words(normalize("pattern"))).alias("word")
    ).distinct()
    known_words = [
        row.word for row in collect_bounded(known_words_df, "dictionary words")
    ]

    texts_df = postings_df.groupBy(normalize("description").alias("text")).count()
    occurrences_df = materialize(
        _extract_word_contexts(texts_df, known_words)
        .groupBy("term", "context")
        .agg(F.count("*").alias("uses"), F.sum("count").alias("postings"))
    )

    is_known = F.col("term").isin(known_words)
    context_weight = F.sum(F.when(is_known, F.col("uses"))) / (
        F.sum("uses") + _CONTEXT_PRIOR
    )
    weights_df = (
        occurrences_df.groupBy("context").agg(context_weight.alias("worth")).dropna()
    )
    has_context = F.col("context").isNotNull()
    scores_df = (
        lookup_join(
            occurrences_df.filter(~is_known),
            weights_df,
            ["context"],
            spread_by=["term"],
        )
        .groupBy("term")
        .agg(
            (
                F.sum(F.col("uses") * F.coalesce("worth", F.lit(0)))
                / (F.sum(F.when(has_context, F.col("uses"))) + _TERM_PRIOR)
            ).alias("score"),
            F.sum(F.when(~has_context, F.col("postings"))).alias("postings"),
        )
    )
    # Round so that floating-point summation order across tasks cannot reorder tied scores.
    return top_n(
        scores_df.withColumn("score", F.round("score", 9)),
        [F.desc("score"), "term"],
        limit,
    )


def _extract_word_contexts(texts_df: DataFrame, known_words: list[str]) -> DataFrame:
    """Emit each token's left and right contexts, plus one null-context row per word and text."""

    def build_context(side: str, index: Column) -> Column:
        neighbour = F.get("words", index)
        return F.concat_ws(
            "",
            F.lit(side),
            F.when(neighbour.isin(known_words), "*").otherwise(neighbour),
        )

    # Append the distinct words to the token array so that a single posexplode yields both.
    tokens_df = texts_df.select("count", words("text").alias("words")).select(
        "*",
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "index", "term"
        ),
    )
    index = F.col("index")
    contexts = F.when(
        index < F.size("words"),
        F.array(build_context("<", index - 1), build_context(">", index + 1)),
    )
    return tokens_df.select("term", "count", F.explode_outer(contexts).alias("context"))
