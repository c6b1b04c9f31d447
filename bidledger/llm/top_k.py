"""Exact maximum inner product search over integer vectors, using branch and bound on one ball tree per shard.

Query blocks are searched against the shards in rounds of increasing size. After each round the results are merged,
and each query's current kth score becomes the pruning threshold for later shards, which return only better results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.operators.joins import explode_salt_buckets
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

WAVE_GROWTH = 16
LEAF_ROWS = 256
# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_NORM = 9.2e18
NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. A task holds one shard and one block
    of queries. Rows with the query's own id are excluded, and ties go to the smaller id.

    A row is skipped if its id, its vector or any component is null, or if its norm is so large that scores
    could overflow 64 bits. Shorter vectors, including empty ones, are zero-padded. Neither candidates nor
    queries are deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    with intermediates(vectors.sparkSession) as keep:
        vectors, num_shards = _assign_round_robin(vectors, "shard", shard_rows)
        queries, num_blocks = _assign_round_robin(queries, "block", block_rows)
        schema = "row long, query_id long, vec_id long, score long"
        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        )

        def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_block, shard, k)

        top_k = vectors.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
        start, stop = 0, 1
        while start < num_shards:
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "row", "score AS kth_score", "vec_id AS kth_id"
            )
            shard_ids = F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
            shard_queries = queries.join(thresholds, "row", "left").withColumn(
                "shard", shard_ids
            )
            candidates = vectors.filter(F.col("shard").between(start, stop - 1))
            candidates = candidates.select(
                "shard",
                explode_salt_buckets(F.lit(num_blocks)).alias("block"),
                "vec_id",
                "vector",
            )
            cogrouped = shard_queries.groupBy("shard", "block").cogroup(
                candidates.groupBy("shard", "block")
            )
            merged = (
                cogrouped.applyInArrow(search, schema)
                .union(top_k.drop("rank"))
                .withColumn("rank", rank)
            )
            top_k = materialize(merged.filter(F.col("rank") <= k))
            start, stop = stop, min(stop * WAVE_GROWTH, num_shards)
        return keep(top_k.select("query_id", "rank", "vec_id", "score"))


def _assign_round_robin(
    df: DataFrame, bucket_col: str, rows_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, bucketed by a hash of a generated row id to avoid skew, and the number of buckets."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    df = df.withColumn("row", F.monotonically_increasing_id())
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    df, metrics = materialize_measuring(df, size=F.count("*"))
    num_buckets = max(math.ceil(metrics["size"] / rows_per_bucket), 1)
    return (
        df.withColumn(bucket_col, F.pmod(F.hash("row"), F.lit(num_buckets))),
        num_buckets,
    )


class BallTreeNode:
    """A ball tree node: a centre and radius that enclose its points, and two children unless it is a leaf."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        # The margin exceeds any rounding error in a bound, so that pruning stays exact.
        self.radius = distances.max() + 1e-9 * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.halves = ()
        if len(points) <= LEAF_ROWS:
            self.points, self.ids = points, ids
        else:
            left_pivot = points[distances.argmax()].astype(np.float64)
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            projection_order = np.argsort(points @ (right_pivot - left_pivot))
            self.halves = tuple(
                BallTreeNode(points[idx], ids[idx])
                for idx in np.array_split(projection_order, 2)
            )


class TopKSearch:
    """Batched ball tree traversal that tracks the running top-k ``scores`` and ``ids`` for a block of queries."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
    ):
        self.queries, self.own_ids = queries, query_ids
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores, self.ids = (
            np.repeat(kth[:, None], k, axis=1) for kth in (kth_scores, kth_ids)
        )
        self.scored_pairs = 0

    def visit(self, node: BallTreeNode, active_idx: np.ndarray) -> None:
        """Search ``node`` for the active queries that cannot prune it, trying the child with the higher bound first."""
        active_idx = active_idx[
            self._bound(node, active_idx) >= self.scores[active_idx, -1]
        ]
        if not len(active_idx):
            return
        if not node.halves:
            self._score_leaf(node, active_idx)
            return
        left, right = node.halves
        left_first = self._bound(left, active_idx) >= self._bound(right, active_idx)
        self.visit(left, active_idx[left_first])
        self.visit(right, active_idx)
        self.visit(left, active_idx[~left_first])

    def _bound(self, node: BallTreeNode, active_idx: np.ndarray) -> np.ndarray:
        return (
            self.queries[active_idx] @ node.centre
            + self.norms[active_idx] * node.radius
        )

    def _score_leaf(self, leaf: BallTreeNode, active_idx: np.ndarray) -> None:
        scores = (self.queries[active_idx] @ leaf.points.T).astype(np.int64)
        self.scored_pairs += scores.size
        beats_kth = _outranks_kth(
            scores, leaf.ids, self.scores[active_idx, -1], self.ids[active_idx, -1]
        )
        query_idx, point_idx = np.nonzero(
            beats_kth & (leaf.ids != self.own_ids[active_idx, None])
        )
        updated_idx = active_idx[np.unique(query_idx)]
        group_keys = np.concatenate(
            [np.repeat(updated_idx, self.ids.shape[1]), active_idx[query_idx]]
        )
        scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[query_idx, point_idx]]
        )
        ids = np.concatenate([self.ids[updated_idx].ravel(), leaf.ids[point_idx]])
        order = np.lexsort((ids, -scores, group_keys))
        top_k_idx = order[
            np.searchsorted(group_keys[order], updated_idx)[:, None]
            + np.arange(self.ids.shape[1])
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


def _outranks_kth(
    scores: np.ndarray, ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray
) -> np.ndarray:
    return (scores > kth_scores[:, None]) | (scores == kth_scores[:, None]) & (
        ids < kth_ids[:, None]
    )


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the rows of the shard that enter each query's top ``k``."""
    vectors = pa.chunked_array(
        [*query_block["vector"].chunks, *shard["vector"].chunks]
    ).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), lengths.max()), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Doubles multiply much faster, and are exact while sums stay below 2 ** 53.
    if np.linalg.norm(padded, axis=1).max() < 2**26:
        padded = padded.astype(np.float64)

    row_ids = query_block["row"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    thresholds = (
        query_block["kth_score"].fill_null(NO_SCORE).to_numpy(),
        query_block["kth_id"].fill_null(0).to_numpy(),
    )
    search = TopKSearch(padded[: len(query_block)], query_ids, *thresholds, k)
    if len(shard):
        search.visit(
            BallTreeNode(padded[len(query_block) :], shard["vec_id"].to_numpy()),
            np.arange(len(query_block)),
        )
    query_idx, rank_idx = np.nonzero(
        _outranks_kth(search.scores, search.ids, *thresholds)
    )
    columns = [
        row_ids[query_idx],
        query_ids[query_idx],
        search.ids[query_idx, rank_idx],
        search.scores[query_idx, rank_idx],
    ]
    return pa.table(columns, ["row", "query_id", "vec_id", "score"])
