"""Algorithms on undirected graphs, represented as edge lists with columns `a` and `b`."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.batches import Batches, map_batches, rebatch
from jobtide.operators.scale import fits_broadcast, lookup_join
from jobtide.sources.scratch import materialize

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_BLOCK = 200_000

_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` connected to another with its `component`, identified by a member node.

    The graph is contracted until no edges remain, then labels are propagated back through the
    merges. In each pass, every block of edges contracts its local components into the member with
    the smallest hash. A node that appears in several blocks connects their roots, and those edges
    form the next graph. Each node is therefore shuffled once per block, regardless of its degree.

    Two passes with the same hash leave only nodes that are the minimum of some neighbourhood.
    Reseeding every two passes thus shrinks any graph by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    merges = []
    for iteration in count():
        members = _contract_blocks(edges, iteration // 2, links_per_block)
        by_hash = Window.partitionBy("node").orderBy("draw", "root")
        window_columns = {
            "hub": F.first("root").over(by_hash),
            "row_no": F.row_number().over(by_hash),
        }
        members = materialize(members.withColumns(window_columns).drop("draw"))
        merges.append(members.filter(F.col("row_no") == 1).select("node", "hub"))
        edges = (
            members.filter(F.col("root") != F.col("hub"))
            .select("root", "hub")
            .toDF("a", "b")
        )
        if edges.isEmpty():
            break

    labels = merges.pop().toDF("node", "component")
    for merge in reversed(merges):
        labelled = lookup_join(
            merge, labels.toDF("hub", "component"), ["hub"], ["node"]
        )
        labels = labelled.select(
            "node", F.coalesce("component", "hub").alias("component")
        )
    return labels


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each node's degree, total edge `weight`, and PageRank after the given iterations."""
    directed_edges = materialize(_symmetrize_edges(edges, "weight"))
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("links"), F.sum("weight").alias("total_weight")
        )
    )
    node_count = max(nodes.count(), 1)
    can_broadcast = fits_broadcast(nodes)

    ranks = nodes.withColumn("rank", F.lit(1 / node_count))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        contribs = ranks.select(
            F.col("node").alias("neighbour"),
            (F.col("rank") / F.col("total_weight")).alias("offer"),
        )
        incoming_rank = F.sum(F.col("offer") * F.col("weight"))
        ranks = (
            directed_edges.join(
                F.broadcast(contribs) if can_broadcast else contribs, "neighbour"
            )
            .groupBy("node")
            .agg(
                F.count("*").alias("links"),
                F.sum("weight").alias("total_weight"),
                ((1 - damping) / node_count + damping * incoming_rank).alias("rank"),
            )
        )
    return ranks


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.select(
        F.inline(F.array(make_edge("a", "b"), make_edge("b", "a"))), *columns
    )


def _contract_blocks(edges: DataFrame, seed: int, links_per_block: int) -> DataFrame:
    """Map each `node` to the `root` with the smallest hash (`draw`) reachable within each block."""

    def contract_partition(batches: Batches) -> Batches:
        for block in rebatch(batches, links_per_block):
            endpoints = pa.concat_arrays([block["a"], block["b"]]).dictionary_encode()
            nodes = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[indices] = np.concatenate([block["draw_a"], block["draw_b"]])
            by_hash = np.argsort(hashes)
            roots = by_hash[
                _find_roots(*np.argsort(by_hash)[indices].reshape(2, -1), len(nodes))
            ]
            yield pa.record_batch(
                {
                    "node": nodes.take(by_hash),
                    "root": nodes.take(roots),
                    "draw": hashes[roots],
                }
            )

    hashed_edges = edges.withColumns(
        {f"draw_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return map_batches(
        hashed_edges,
        contract_partition,
        f"node {node_type}, root {node_type}, draw long",
    )


def _find_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Run union-find: link roots to their smallest adjacent root and compress paths until stable."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
