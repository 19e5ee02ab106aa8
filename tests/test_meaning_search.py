"""Tests for semantic search and term vectors: shuffle sizes and parity with brute-force search."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtide.learning import semantic, vectors
from jobtide.operators import scale
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import create_literal_df
from tests.builders import make_df, make_posting, values
from tests.compare import physical_plan

SEARCH_SCHEMA = "search_id bigint, text string, excluded_words string"


@pytest.fixture
def shuffles(monkeypatch):
    """Record the row count of each shuffle stage whenever a DataFrame is materialised."""
    row_counts = []

    def record_and_materialize(df):
        df.collect()
        query_execution = df._jdf.queryExecution()
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            query_execution, "formatted"
        )
        stage_counts = re.findall(r"ShuffleQueryStage.*rowCount=([^),]+)", plan)
        assert stage_counts or "ShuffleQueryStage" not in physical_plan(df)
        row_counts.extend(map(float, stage_counts))
        return materialize(df)

    for module in (semantic, vectors, scale):
        monkeypatch.setattr(
            module, "materialize", record_and_materialize, raising=False
        )
    return row_counts


@pytest.fixture
def few_words_fit(spark, monkeypatch):
    """Lower the broadcast limit so that only the most frequent terms are broadcast."""
    for module in (vectors, scale):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 2000, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_query_posting_pairs_are_not_shuffled(spark, shuffles):
    rows = [make_posting(n, description=f"we offer w{n}") for n in range(300)]
    searches = create_literal_df(
        spark, [(n, f"offer w{n}", None) for n in range(50)], SEARCH_SCHEMA
    )
    index = semantic.build_index(make_df(spark, "job_postings", rows))
    assert semantic.materialize(index.search(searches)).count() == 50 * 10
    assert max(shuffles) < 300 * 50 / 10


@pytest.mark.parametrize("large_vocabulary", [False, True])
def test_frequent_term_occurrences_are_not_shuffled(
    spark, shuffles, request, large_vocabulary
):
    if large_vocabulary:
        request.getfixturevalue("few_words_fit")
    rows = [(n, [f"r{n}", *(f"c{k}" for k in range(24))]) for n in range(200)]
    documents = create_literal_df(spark, rows, "id bigint, terms array<string>")
    weights = documents.select(
        F.explode("terms").alias("term"), F.lit(3.0).alias("weight")
    ).distinct()
    unit_vectors = vectors.materialize(
        vectors.build_unit_vectors(documents, "id", weights)
    )
    assert values(unit_vectors) == sorted(
        (n, term, 0.2) for n, terms in rows for term in terms
    )
    assert max(shuffles) < 200 * 25 / 5


def brute_force_search(
    groups: dict, query_terms: list[str], excluded_terms: set[str], limit: int
) -> list[tuple]:
    """Score one query against every group, using pseudo-relevance feedback, and return the top matches."""
    doc_counts = Counter(term for terms in groups.values() for term in terms)
    doc_freqs = {term: count / (len(groups) + 1) for term, count in doc_counts.items()}

    def l2_normalize(entries):
        norm = math.hypot(*(weight for _, weight in entries))
        return [(term, weight / norm) for term, weight in entries]

    def vectorize(terms):
        return l2_normalize(
            [(term, -math.log(doc_freqs[term])) for term in terms if term in doc_freqs]
        )

    def rank_groups(query_vector, excluded_terms):
        scores = []
        for group, terms in groups.items():
            group_vector = dict(vectorize(terms))
            cosine = sum(
                weight * group_vector.get(term, 0) for term, weight in query_vector
            )
            if cosine and not excluded_terms & terms:
                scores.append((-round(cosine, 9), group))
        return sorted(scores)

    top_matches = rank_groups(vectorize(query_terms), set())[: semantic.FEEDBACK_GROUPS]
    feedback_counts = Counter(
        term for _, group in top_matches for term in groups[group]
    )
    feedback_freqs = {
        term: count / len(top_matches)
        for term, count in feedback_counts.items()
        if count > 1
    }
    ranked_terms = sorted(
        (-freq * math.log(freq / doc_freqs[term]), term)
        for term, freq in feedback_freqs.items()
    )
    top_terms = ranked_terms[: semantic.ADDED_WORDS]
    feedback_vector = l2_normalize(
        [(term, -weight) for weight, term in top_terms if weight < 0]
    )
    expanded_query = Counter(
        {term: semantic.FEEDBACK_WEIGHT * weight for term, weight in feedback_vector}
    )
    for term, weight in vectorize(query_terms):
        expanded_query[term] += weight
    results = rank_groups(l2_normalize(expanded_query.items()), excluded_terms)[:limit]
    return [(row_no, group, -score) for row_no, (score, group) in enumerate(results, 1)]


def test_ranking_with_small_blocks_matches_brute_force(
    spark, monkeypatch, few_words_fit
):
    monkeypatch.setattr(semantic, "BLOCK_WORDS", 20, raising=False)
    rng = random.Random(7)

    def make_text(word_count: int) -> str:
        return " ".join(f"w{int(90 ** rng.random())}" for _ in range(word_count))

    # Duplicate descriptions from different companies form separate groups whose scores tie across blocks.
    texts = [make_text(8) for _ in range(60)] + ["w1 tied"] * 30 + [""]
    rows = [
        make_posting(n, company_name=f"Company {n}", description=t)
        for n, t in enumerate(texts)
    ]
    queries = [(n, make_text(1 + n % 5), make_text(n % 2)) for n in range(12)]
    queries += [
        (0, "w2 w3", "w9"),
        (None, "w2", ""),
        (12, "tied", "unknown"),
        (13, "unknown", "w1"),
    ]

    postings = make_df(spark, "job_postings", rows)
    groups = {
        g: set(t.split())
        for g, t in values(fingerprint(postings), GROUP, "description")
    }
    expected = []
    for search_id in [None, *range(14)]:
        query_rows = [row for row in queries if row[0] == search_id]
        terms, excluded_terms = (
            [term for row in query_rows for term in set(row[n].split())] for n in (1, 2)
        )
        expected += [
            (search_id, *row)
            for row in brute_force_search(groups, terms, set(excluded_terms), 5)
        ]

    results = semantic.build_index(postings).search(
        create_literal_df(spark, queries, SEARCH_SCHEMA), 5
    )
    assert values(results) == expected
