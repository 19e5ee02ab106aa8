"""Clustering of exact and near-duplicate documents.

Texts with a matching Order MinHash sketch share a bucket. Buckets with the same smallest node,
their *hub*, form one candidate *neighbourhood*. Tasks verify each neighbourhood by banded alignment
and emit a spanning set of edges rather than all pairs. Clusters are the connected components.

A neighbourhood that is too large for one task is verified in blocks. An exact second pass resolves
the remaining cross-block pairs, so no candidate is dropped: see `_find_cross_block_edges`.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import ROW_KEY, row_key, with_batch_results
from jobtide.llm.order_minhash import (
    OrderMinHash,
    occurrence_labelled,
    packed,
    hash_words,
)
from jobtide.operators.batches import map_records
from jobtide.operators.graphs import connected_components
from jobtide.operators.scale import first_per_key, lookup_join, prefilter_by_batch_keys
from jobtide.sources.scratch import materialize

# Target block size. A text with more than ORDINARY_SHINGLES shingles counts as multiple texts.
TEXTS_PER_BLOCK = 256
ORDINARY_SHINGLES = 2000


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents and return each one's id, `class_id`, `class_size` and `kept` flag.

    Two texts share an edge if their edit similarity is at least `minhash.threshold`, and a cluster
    is a connected component. Its `class_id` is its smallest id, and exactly one row with that id is
    kept. Case and whitespace differences are ignored, so null, empty and blank texts form one
    cluster. Texts shorter than one shingle match only if their words are identical.

    Null ids sort last. Repeated rows count as duplicates. Different texts with the same id are
    separate documents, so their clusters may share a `class_id`. Other columns are ignored.
    """
    members = _assign_clusters(documents, minhash, id_column, text_column)
    return members.select(
        F.col("id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents marked `kept` by `cluster_near_duplicates`, with columns unchanged."""
    representatives = _assign_clusters(
        documents, minhash, id_column, text_column
    ).filter("kept")
    keyed_df = documents.select(
        *row_key(id_column, text_column), F.struct("*").alias("document")
    )
    deduped_df = first_per_key(keyed_df, ROW_KEY, ROW_KEY).join(
        representatives, ROW_KEY, "semi"
    )
    return deduped_df.select("document.*")


def _assign_clusters(
    documents: DataFrame, minhash: OrderMinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return the row key, `id`, `class_id`, `class_size` and `kept` flag of each document."""
    texts = documents.select(
        *row_key(id_column, text_column),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
    )
    # The node id is a digest of the text's words, so exact duplicates collapse into one node.
    signature_schema = "node long, shingles long, sketches array<long>"
    signed = with_batch_results(texts, "text", minhash.sign, signature_schema).drop(
        "text"
    )
    # A materialized surrogate key distinguishes duplicate rows without shuffling them to one task.
    signed = materialize(signed.withColumn("serial", F.monotonically_increasing_id()))
    components = _find_components(texts, signed, minhash)
    members = _with_cluster_labels(
        signed.select(*ROW_KEY, "id", "node", "serial"), components, ["serial"]
    )

    sort_key = F.struct(
        F.col("id").isNull().alias("unnamed"), "id", "text_key", "serial"
    )
    stats = members.groupBy("label").agg(
        F.min(sort_key).alias("head"), F.count("*").alias("rows")
    )
    representative = F.coalesce("head", sort_key)
    return lookup_join(
        members, stats.filter(F.col("rows") > 1), ["label"], ["serial"]
    ).select(
        *ROW_KEY,
        "id",
        representative["id"].alias("class_id"),
        F.coalesce("rows", F.lit(1)).alias("class_size"),
        (representative == sort_key).alias("kept"),
    )


def _find_components(
    texts: DataFrame, signed: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    neighbours = materialize(_build_candidate_neighbourhoods(signed))
    words = materialize(_words(texts, signed, neighbours))

    block_counts = neighbours.groupBy("hub").agg(
        _num_blocks(F.sum("weight")).alias("blocks")
    )
    candidates = lookup_join(
        neighbours, block_counts.filter(F.col("blocks") > 1), ["hub"], ["node"]
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    # Replicate the hub to every block so it can connect the components found in each.
    hub_blocks = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), num_blocks - 1)
    )
    blocked_df = candidates.withColumn(
        "block", F.explode(hub_blocks.otherwise(F.array(_assign_block(num_blocks))))
    )
    cells = blocked_df.withColumns(
        {"cell": F.xxhash64("hub", "block"), "label": F.col("node")}
    )
    components = materialize(
        connected_components(materialize(_find_similarity_edges(cells, words, minhash)))
    )

    oversized_df = candidates.filter(F.col("blocks") > 1).drop("blocks")
    if oversized_df.isEmpty():
        return components
    cross_edges = materialize(
        _find_cross_block_edges(oversized_df, components, words, minhash)
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(cross_edges))


def _build_candidate_neighbourhoods(signed: DataFrame) -> DataFrame:
    """Pair each `hub` with every `node` in its buckets, with a `weight` based on text length."""
    weight = F.least(
        F.ceil(F.col("shingles") / ORDINARY_SHINGLES), F.lit(TEXTS_PER_BLOCK // 2)
    )
    entries = signed.select(
        F.explode("sketches").alias("sketch"), "node", weight.alias("weight")
    )
    buckets = entries.groupBy("sketch").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    # Materializing gives this side its own shuffle for the join, so Spark can split skewed keys.
    bucket_hubs = materialize(
        buckets.filter(F.col("hub") != F.col("last")).drop("last")
    )
    return entries.join(bucket_hubs, "sketch").drop("sketch").distinct()


def _words(texts: DataFrame, signed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the packed word hashes (`words`) of one source document per candidate `node`."""
    sources = signed.select("node", *ROW_KEY).dropDuplicates(["node"])
    sources = materialize(sources.join(candidates, "node", "semi"))
    node_texts = (
        prefilter_by_batch_keys(texts, sources, ROW_KEY)
        .join(sources, ROW_KEY)
        .select("node", "text")
    )
    words = with_batch_results(
        node_texts,
        "text",
        lambda block: [[*map(packed, hash_words(block))]],
        "words binary",
    )
    return first_per_key(words.drop("text"), ["node"], ["node"])


def _find_similarity_edges(
    cells: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the labels of similar nodes within each `cell`."""

    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, cell_rows in groupby(rows, itemgetter(0)):
            _, labels, texts = zip(*cell_rows, strict=True)
            yield from minhash.connect(texts, labels)

    cell_words = (
        cells.join(words, "node").select("cell", "label", "words").repartition("cell")
    )
    return map_records(
        cell_words.sortWithinPartitions("cell", "label"), verify, "a long, b long"
    )


def _find_cross_block_edges(
    oversized_df: DataFrame,
    components: DataFrame,
    words: DataFrame,
    minhash: OrderMinHash,
) -> DataFrame:
    """Find the edges between clusters missed by splitting oversized neighbourhoods into blocks.

    These neighbourhoods mostly contain duplicates that already form one cluster, or texts that
    share a passage but have too many unique shingles to match anything. The remaining outliers
    are compared against every block, with one pair of blocks per cell.
    """
    oversized_df = oversized_df.join(
        _find_isolated_nodes(words.join(oversized_df, "node", "semi"), minhash),
        "node",
        "anti",
    )
    members = materialize(_with_cluster_labels(oversized_df, components, ["hub"]))
    weights = members.groupBy("hub", "label").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("hub").agg(
        F.max_by("label", F.struct("weight", "label")).alias("main_label"),
        _num_blocks(F.max("weight")).alias("main_blocks"),
        _num_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    outlier_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    members = lookup_join(
        members, layouts.filter(outlier_blocks > 0), ["hub"], ["node"], "inner"
    )

    is_outlier = F.col("label") != F.col("main_label")
    block = F.when(is_outlier, _assign_block(outlier_blocks)).otherwise(
        outlier_blocks + _assign_block(main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    cell = F.xxhash64("hub", F.least(block, "met"), F.greatest(block, "met"))
    cells = members.withColumn("met", F.explode(paired_blocks)).select(
        cell.alias("cell"), "node", "label"
    )
    return _find_similarity_edges(cells, words, minhash)


def _find_isolated_nodes(words: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Find nodes with too many unique shingles to reach the similarity threshold with any other."""

    def hash_shingles(block: list[bytes]) -> list:
        return [
            [
                occurrence_labelled(minhash.shingles(text)).view(np.int64)
                for text in block
            ]
        ]

    shingles = with_batch_results(
        words, "words", hash_shingles, "shingles array<long>"
    ).select(
        "node",
        F.size("shingles").alias("length"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("length").alias("length"),
    )
    unique_counts = (
        frequencies.filter(F.col("holders") == 1).groupBy("node", "length").count()
    )
    return unique_counts.filter(
        F.col("count") > (1 - minhash.threshold) * F.col("length") + 1e-9
    )


def _with_cluster_labels(
    df: DataFrame, components: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Add each node's cluster `label`. A node with no edges forms a singleton cluster."""
    joined_df = lookup_join(df, components, ["node"], spread_by)
    return joined_df.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )


def _num_blocks(weight: Column) -> Column:
    return F.ceil(weight / TEXTS_PER_BLOCK)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), num_blocks)
