"""Iterative algorithms on undirected graphs, given as an edge list with columns ``a`` and ``b``.

Neighbours are aggregated and never collected, so a high-degree node (hub) cannot overload a task. Iterations are
checkpointed to shared storage, which truncates lineage and limits recomputation after executor loss to the current step.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.operators.joins import (
    SizedTable,
    explode_salt_buckets,
    lookup_join,
    sized_join,
    num_salt_buckets,
)
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

EDGES_PER_SHARD = 100_000
ITERATIONS_PER_WRITE = 5
PEELED_EDGES_PER_TASK = 500_000
LOW_DEGREE_MARGIN = 64


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as (``node``, ``neighbour``), preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which contract a path of any length in a logarithmic number of iterations.
    """
    a, b, node, min_node = (F.col(name) for name in ("a", "b", "node", "lowest"))
    unconverged_count = F.count_if((min_node < node) & (F.col("degree") > 1))
    with intermediates(edges.sparkSession) as save_result:
        # Invariant from here on: every edge points from the larger node a to the smaller node b.
        edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        while True:
            edges = materialize(edges.filter(a != b).distinct())
            nodes = symmetrize_edges(edges).groupBy("node")
            nodes = nodes.agg(
                F.least(node, F.min("neighbour")).alias("lowest"),
                F.count("*").alias("degree"),
            )
            nodes, metrics = materialize_measuring(nodes, unsettled=unconverged_count)
            if not metrics["unsettled"]:
                return save_result(nodes.select(node, min_node.alias("component")))

            large_star = lookup_join(
                edges, nodes.select(node.alias("b"), min_node), ["b"]
            )
            large_star = large_star.select(a, min_node.alias("b")).distinct()
            small_star = lookup_join(
                large_star, large_star.groupBy(a).agg(F.min(b).alias("lowest")), ["a"]
            )
            edges = small_star.select(
                F.when(b == min_node, a).otherwise(b).alias("a"), min_node.alias("b")
            )


def k_core(
    edges: DataFrame, k: int, edges_per_task: int = PEELED_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``degree`` in the k-core, the largest subgraph with all degrees at least ``k``.

    ``edges`` must be distinct and materialized, since every iteration reads them; none rewrites them. In each
    iteration, a task takes one partition of the edges between low-degree nodes, which excludes hubs, and peels as
    many layers as it can locally. Degrees are then decremented along the edges of the removed nodes only.
    """
    degree = F.col("degree")
    is_low_degree = degree < k + LOW_DEGREE_MARGIN
    metric_exprs = {
        "weak": F.count_if(degree < k),
        "fragile_ends": F.sum(F.when(is_low_degree, degree)),
    }
    with intermediates(edges.sparkSession) as save_result:
        nodes, metrics = materialize_measuring(degrees(edges), **metric_exprs)
        while metrics["weak"]:
            subgraph = edges
            for endpoint in ("a", "b"):
                subgraph = sized_join(
                    subgraph,
                    nodes.filter(is_low_degree).toDF(endpoint, f"{endpoint}_degree"),
                    [endpoint],
                )
            num_tasks = max(math.ceil(metrics["fragile_ends"] / 2 / edges_per_task), 1)
            below_k = nodes.filter(degree < k).select("node")
            peeled = subgraph.repartition(num_tasks, "a").mapInArrow(
                lambda batches: _peel(batches, k), below_k.schema
            )
            removed = SizedTable(below_k.union(peeled).distinct())
            nodes, metrics = materialize_measuring(
                _remove_nodes(nodes, edges, removed), **metric_exprs
            )
        return save_result(nodes)


def _remove_nodes(nodes: DataFrame, edges: DataFrame, removed: SizedTable) -> DataFrame:
    """Drop the newly ``removed`` nodes and decrement the degrees of their remaining neighbours."""
    removed_edges = removed.join(symmetrize_edges(edges), ["node"], "left_semi")
    degree_updates = (
        nodes.withColumn("stays", F.lit(True))
        .union(removed.table.selectExpr("node", "0", "false"))
        .union(removed_edges.selectExpr("neighbour", "-1", "NULL"))
    )
    totals = degree_updates.groupBy("node").agg(
        F.sum("degree").alias("degree"), F.bool_and("stays").alias("stays")
    )
    return totals.filter("stays").drop("stays")


def _peel(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Iteratively remove nodes with degree below ``k`` using only this partition's edges, and yield them."""
    degree, neighbours = {}, defaultdict(list)
    for batch in batches:
        for src, dst in ("ab", "ba"):
            nodes = batch[src].to_pylist()
            degree.update(zip(nodes, batch[f"{src}_degree"].to_pylist()))
            for node, neighbour in zip(nodes, batch[dst].to_pylist()):
                neighbours[node].append(neighbour)
    removed = [node for node in degree if degree[node] < k]
    for neighbour in (neighbour for node in removed for neighbour in neighbours[node]):
        degree[neighbour] -= 1
        if degree[neighbour] == k - 1:
            removed.append(neighbour)
    if removed:
        yield pa.record_batch({"node": pa.array(removed, batch["a"].type)})


def degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree``."""
    return symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and weighted PageRank ``score`` after exactly ``iterations`` steps.

    ``edges`` must be distinct and have a ``weight``. They are partitioned once by source node and cached;
    only scores are shuffled after that. A hub's edges are sharded, and its score is replicated to each shard.
    """
    with intermediates(edges.sparkSession) as save_result:
        directed_edges = symmetrize_edges(materialize(edges))
        nodes = directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total")
        )
        num_shards = num_salt_buckets(F.col("degree"), edges_per_shard)
        nodes = nodes.withColumns(
            {"id": F.monotonically_increasing_id(), "shards": num_shards}
        )
        hub_count = F.count_if(num_shards > 1)
        nodes, metrics = materialize_measuring(nodes, size=F.count("*"), hubs=hub_count)
        uniform_score = 1 / max(metrics["size"], 1)
        # Without hubs the scores are already co-partitioned with the edges, which saves one shuffle per iteration.
        join_keys = ["id", "shard"] if metrics["hubs"] else ["id"]

        transitions = (
            _build_transitions(directed_edges, nodes).repartition(*join_keys).persist()
        )
        try:
            transitions.count()
            new_score = (1 - damping) * uniform_score + damping * F.sum(
                F.col("score") * F.col("share")
            )
            scores = nodes.select("id", "shards", F.lit(uniform_score).alias("score"))
            for iteration in range(1, iterations + 1):
                replicated = scores.withColumn(
                    "shard", explode_salt_buckets(F.col("shards"))
                ).hint("shuffle_hash")
                scores = (
                    transitions.join(replicated, join_keys)
                    .groupBy("target", "target_shards")
                    .agg(new_score)
                )
                scores = scores.toDF("id", "shards", "score")
                if iteration % ITERATIONS_PER_WRITE == 0:
                    scores = materialize(scores)
            return save_result(
                nodes.join(scores, "id").select("node", "degree", "score")
            )
        finally:
            transitions.unpersist()


def _build_transitions(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each directed edge's source ``id`` and ``shard``, target, and transition probability (``share``)."""
    targets = nodes.selectExpr(
        "node AS neighbour", "id AS target", "shards AS target_shards"
    )
    return lookup_join(
        lookup_join(directed_edges, nodes, ["node"]), targets, ["neighbour"]
    ).select(
        "id",
        F.pmod(F.hash("target"), F.col("shards")).alias("shard"),
        "target",
        "target_shards",
        (F.col("weight") / F.col("total")).alias("share"),
    )
