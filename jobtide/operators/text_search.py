"""Rank opportunities by the relevance of their descriptions to short keyword queries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import tokenize_query, word_count
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.scale import top_n_per_key
from jobtide.sources.scratch import materialize

# Standard BM25 parameters: k1 controls term frequency saturation, and b controls document
# length normalization.
_K1 = 1.2
_B = 0.75


def bm25_search(
    postings: DataFrame, queries: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the top groups for each query by BM25 score, treating each group as one document.

    Descriptions are reduced map-side to their length and query term frequencies, so neither the
    text nor an inverted index is shuffled.
    """
    terms = sorted({word for query in queries for word in tokenize_query(query)})
    matches = F.filter(
        F.split("normalized_description", " "), lambda word: word.isin(terms)
    )
    documents = materialize(
        fingerprint(postings)
        .select(
            GROUP,
            word_count("normalized_description").alias("length"),
            matches.alias("found"),
        )
        .select(
            GROUP,
            "length",
            *(_term_frequency(term).alias(f"tf_{term}") for term in terms),
        )
        .distinct()
    ).filter(F.col("length") > 0)

    num_docs, mean_length, *doc_freqs = documents.agg(
        F.count("*"),
        F.avg("length"),
        *(F.count_if(F.col(f"tf_{term}") > 0) for term in terms),
    ).first()
    length_norm = _K1 * (1 - _B + _B * F.col("length") / mean_length)
    term_scores = {}
    for term, doc_freq in zip(terms, doc_freqs, strict=True):
        idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        tf = F.col(f"tf_{term}")
        term_scores[term] = idf * (_K1 + 1) * tf / (tf + length_norm)

    def score_query(query: str) -> Column:
        score = sum(
            (term_scores[word] for word in sorted(set(tokenize_query(query)))),
            F.lit(0.0),
        )
        return F.struct(F.lit(query).alias("search_text"), score.alias("score"))

    scores = documents.select(
        GROUP, F.inline(F.array(*map(score_query, dict.fromkeys(queries))))
    )
    order_by = [F.round("score", 6).desc(), GROUP]
    top_results = top_n_per_key(
        scores.filter(F.col("score") > 0), ["search_text"], order_by, limit
    )
    return top_results.select("search_text", "row_no", GROUP, "score")


def _term_frequency(term: str) -> Column:
    return F.size("found") - F.size(F.array_remove("found", term))
