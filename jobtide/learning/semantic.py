"""Semantic search over job descriptions with pseudo-relevance feedback.

A query first retrieves the postings that share its terms. It is then expanded with the terms that
distinguish those postings from the corpus (Rocchio, 1971), so it also matches postings that are
worded differently. The vocabulary is not pruned, and queries, terms and postings all stay in
DataFrames.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.functions.text import normalize, words
from jobtide.learning.vectors import (
    extract_group_terms,
    l2_normalize,
    build_unit_vectors,
    with_vector_norms,
)
from jobtide.operators.batches import prepare_workers
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.scale import (
    lookup_join,
    prefilter_by_batch_keys,
    top_n_per_key,
    union_all,
)
from jobtide.sources.scratch import materialize

# Query expansion: the number of top matches used as feedback, and the number of terms to add.
FEEDBACK_GROUPS = 20
ADDED_WORDS = 10
# L2 norm of the expansion vector, relative to the unit-length query vector.
FEEDBACK_WEIGHT = 0.5
# Approximate terms per block. A task compares one group block with one query block at a time.
BLOCK_WORDS = 500_000


@dataclass(frozen=True)
class SemanticIndex:
    """A vocabulary with each term's `share` of groups and `weight`, plus one vector per group.

    Each vector is one row: the group's `terms` and the L2 norm (`length`) of their weights.
    """

    vocabulary: DataFrame
    vectors: DataFrame

    def search(self, searches: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top groups by cosine similarity for each query.

        `searches` has `search_id`, `text` and `excluded_words`. The text can be a question or a
        posting's description. A query with no terms in the vocabulary returns nothing. Groups that
        contain an excluded word are filtered out.
        """

        def tokenize(column: str) -> DataFrame:
            distinct_terms = F.array_distinct(words(normalize(column)))
            return searches.select("search_id", distinct_terms.alias("terms"))

        query_terms = materialize(
            build_unit_vectors(tokenize("text"), "search_id", self.vocabulary)
        )
        expansion_terms = self._telling_words(
            materialize(self._closest(query_terms, FEEDBACK_GROUPS))
        )
        combined = union_all(
            [
                query_terms,
                expansion_terms.withColumn("weight", FEEDBACK_WEIGHT * F.col("weight")),
            ]
        )
        expanded = combined.groupBy("search_id", "term").agg(
            F.sum("weight").alias("weight")
        )
        excluded = tokenize("excluded_words").select(
            "search_id", F.explode("terms").alias("term")
        )
        return self._closest(
            materialize(union_all([l2_normalize(expanded, "search_id"), excluded])),
            limit,
        )

    def _closest(self, query_terms: DataFrame, limit: int) -> DataFrame:
        """Rank the groups that share a term with a query. A null weight marks an excluded term.

        A frequent term matches most groups, so query-group pairs are never materialized. Instead,
        every group block is compared with every query block and emits only each query's top groups.
        """
        query_weights = query_terms.withColumnRenamed("weight", "wanted")
        known_terms = lookup_join(
            query_weights, self.vocabulary, ["term"], ["search_id"], how="inner"
        )
        term_score = F.struct("term", (F.col("wanted") * F.col("weight")).alias("gain"))
        searches = materialize(
            known_terms.groupBy("search_id").agg(
                F.collect_list(term_score).alias("gains")
            )
        )

        group_block, all_group_blocks = _assign_blocks(
            self.vectors, GROUP, F.size("terms")
        )
        search_size = F.size("gains").cast("long") + limit
        search_block, all_search_blocks = _assign_blocks(
            searches, "search_id", search_size
        )
        # Joining the terms into one string halves their shuffle size compared with an array.
        packed = self.vectors.withColumn("terms", F.array_join("terms", " "))
        left = packed.withColumns(
            {"groups": group_block, "searches": all_search_blocks}
        )
        right = searches.withColumns(
            {"groups": all_group_blocks, "searches": search_block}
        )
        cogrouped = left.groupBy("groups", "searches").cogroup(
            right.groupBy("groups", "searches")
        )

        prepare_workers(query_terms.sparkSession)
        match_schema = StructType.fromDDL(f"{GROUP} string, similarity double")
        block_matches = cogrouped.applyInArrow(
            lambda groups, searches: _top_matches_in_block(groups, searches, limit),
            StructType([searches.schema["search_id"], *match_schema]),
        )
        top_matches = top_n_per_key(
            block_matches, ["search_id"], [F.desc("similarity"), GROUP], limit
        )
        return top_matches.select("search_id", "row_no", GROUP, "similarity")

    def _telling_words(self, matches: DataFrame) -> DataFrame:
        """Select expansion terms shared by several matches, weighted by overrepresentation."""
        counted = matches.withColumn(
            "matches", F.count("*").over(Window.partitionBy("search_id"))
        )
        with_terms = counted.join(
            prefilter_by_batch_keys(self.vectors, matches, [GROUP]), GROUP
        )
        occurrences = with_terms.select(
            "search_id", "matches", F.explode("terms").alias("term")
        )
        shared_terms = (
            occurrences.groupBy(occurrences.columns).count().filter(F.col("count") > 1)
        )
        match_share = F.col("count") / F.col("matches")
        scored = lookup_join(
            shared_terms, self.vocabulary, ["term"], ["search_id"]
        ).withColumn("weight", match_share * F.log(match_share / F.col("share")))
        order = [F.desc("weight"), "term"]
        top_terms = top_n_per_key(
            scored.filter(F.col("weight") > 0), ["search_id"], order, ADDED_WORDS
        )
        return l2_normalize(top_terms, "search_id")


def build_index(postings: DataFrame) -> SemanticIndex:
    """Build an index weighted by inverse document frequency, with each group as one document."""
    groups = materialize(extract_group_terms(fingerprint(postings)).drop("search_role"))
    share = F.col("count") / (groups.count() + 1)
    term_counts = (
        groups.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    vocabulary = term_counts.select(
        "term", share.alias("share"), (-F.log(share)).alias("weight")
    )
    vocabulary = materialize(vocabulary)
    return SemanticIndex(
        vocabulary, materialize(with_vector_norms(groups, GROUP, vocabulary))
    )


def _assign_blocks(df: DataFrame, key: str, size: Column) -> tuple[Column, Column]:
    """Return a hash-based block id column and a generator that replicates a row to all blocks."""
    row_count, total_size = df.agg(F.count("*"), F.sum(size)).first()
    num_blocks = max(min(math.ceil((total_size or 0) / BLOCK_WORDS), row_count), 1)
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")
    return block_id, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _top_matches_in_block(groups: pa.Table, searches: pa.Table, limit: int) -> pa.Table:
    """Return each query's most similar groups in this block, breaking ties by smallest group id."""
    groups = groups.sort_by(GROUP)
    group_terms = pc.split_pattern(groups["terms"].combine_chunks(), " ")
    norms = groups["length"].to_numpy()
    query_vectors = searches["gains"].combine_chunks()
    query_terms, term_scores = query_vectors.flatten().flatten()
    encoded_terms = query_terms.dictionary_encode()

    term_ids = (
        pc.index_in(group_terms.flatten(), encoded_terms.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    order = np.argsort(term_ids)
    inverted_index = group_terms.value_parent_indices().to_numpy()[order]
    offsets = np.searchsorted(
        term_ids[order], np.arange(len(encoded_terms.dictionary) + 1)
    )

    entries = zip(
        encoded_terms.indices.to_numpy(),
        term_scores.fill_null(-np.inf).to_numpy(),
        strict=True,
    )
    query_indices = []
    group_indices = []
    similarities = []
    for query_idx, num_terms in enumerate(query_vectors.value_lengths().to_pylist()):
        dot_products = np.zeros(len(groups))
        for term_id, score in islice(entries, num_terms):
            dot_products[
                inverted_index[offsets[term_id] : offsets[term_id + 1]]
            ] += score
        candidates = np.flatnonzero(dot_products > 0)
        cosines = np.round(dot_products[candidates] / norms[candidates], 9)
        top_indices = np.argsort(-cosines, kind="stable")[:limit]
        query_indices += [query_idx] * len(top_indices)
        group_indices += candidates[top_indices].tolist()
        similarities += cosines[top_indices].tolist()
    return pa.table(
        {
            "search_id": searches["search_id"].take(
                pa.array(query_indices, pa.int64())
            ),
            GROUP: groups[GROUP].take(pa.array(group_indices, pa.int64())),
            "similarity": pa.array(similarities, pa.float64()),
        }
    )
