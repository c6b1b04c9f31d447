"""Community detection on a bipartite member-group graph, without enumerating pairs of members.

Uses label propagation: each group takes the top-scoring label of its members, and each member that of its
groups. Propagation alone converges to small fragments, so communities are then merged where that increases
modularity. This follows Liu and Murata, "An Efficient Algorithm for Optimizing Bipartite Modularity in
Bipartite Networks" (2010). Each iteration is linear in the number of memberships, and tie-breaking is deterministic.

Memberships are partitioned once for each side and cached; only labels and votes are shuffled after that.
"""

from contextlib import ExitStack, closing

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.operators.graph import EDGES_PER_SHARD, symmetrize_edges
from bidledger.operators.joins import (
    repartition_for_fanout,
    explode_salt_buckets,
    lookup_join,
    num_salt_buckets,
)
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

_OTHER_SIDE = {"member": "group", "group": "member"}


def find_communities(
    memberships: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Label each ``member`` with a ``community``, which is identified by a member id.

    ``memberships`` must be materialized and hold distinct, non-null (``group``, ``member``) rows. The search runs
    until no merge would increase modularity. Modularity never decreases, so the last iteration is also the best.
    """
    with intermediates(memberships.sparkSession) as save_result:
        with closing(CommunitySearch(memberships, edges_per_shard)) as search:
            while search.advance():
                pass
        return save_result(search.members.selectExpr("member", "label AS community"))


class CommunitySearch:
    """Search state: the current labels of ``members`` and ``groups``, and a lower bound on their ``modularity``.

    A member or group with more than ``edges_per_shard`` edges is a hub. Its edges are sharded, its label is
    replicated to each shard, and its incoming votes are pre-aggregated before the shuffle.
    """

    def __init__(self, memberships: DataFrame, edges_per_shard: int = EDGES_PER_SHARD):
        groups = memberships.groupBy("group").agg(F.count("*").alias("group_degree"))
        members = materialize(
            memberships.groupBy("member").agg(F.count("*").alias("member_degree"))
        )
        edges = lookup_join(
            lookup_join(memberships, groups, ["group"]), members, ["member"]
        )
        has_hubs = {
            side: F.bool_or(F.col(f"{side}_degree") > edges_per_shard)
            for side in _OTHER_SIDE
        }
        edges, metrics = materialize_measuring(edges, links=F.count("*"), **has_hubs)
        self._total = max(metrics["links"], 1)
        self._links_per_shard = edges_per_shard
        self._sides_with_hubs = {side for side in has_hubs if metrics[side]}
        self._links = {
            src_side: self._placed(edges, src_side) for src_side in _OTHER_SIDE
        }
        with ExitStack() as cleanup:
            for partitioned_edges in self._links.values():
                cleanup.callback(partitioned_edges.unpersist)
                partitioned_edges.persist().count()
            initial_labels = members.selectExpr(
                "member", "member AS label", "member_degree AS degree"
            )
            self.members, self.groups, self._crossings, self.modularity = self._spread(
                initial_labels
            )
            self._cached = cleanup.pop_all()

    def close(self) -> None:
        """Unpersist the cached edges. The labels remain readable."""
        self._cached.close()

    def advance(self) -> int:
        """Merge communities, then propagate labels if that improves modularity. Return the number of merges."""
        candidates, metrics = materialize_measuring(
            self._favourites(), suitors=F.count("*")
        )
        if not metrics["suitors"]:
            return 0
        merges, metrics = materialize_measuring(
            self._mergers(candidates), count=F.count("*"), gain=F.sum("gain")
        )
        self.members = materialize(_relabel(self.members, merges))
        self.modularity += metrics["gain"] / self._total

        members, groups, cross_edges, modularity = self._spread(self.members)
        if modularity > self.modularity:
            self.members, self.groups, self._crossings, self.modularity = (
                members,
                groups,
                cross_edges,
                modularity,
            )
        else:
            self.groups = materialize(_relabel(self.groups, merges))
            relabelled_edges = _relabel(
                _relabel(self._crossings, merges, "a"), merges, "b"
            )
            self._crossings = materialize(
                _sum_counts(relabelled_edges.filter("a <> b"), "a", "b")
            )
        return metrics["count"]

    def _placed(self, edges: DataFrame, src_side: str) -> DataFrame:
        """Partition edges by ``src_side`` and shard. Sorting by destination makes the votes compress well."""
        dst_side = _OTHER_SIDE[src_side]
        shard = F.pmod(
            F.hash(dst_side),
            num_salt_buckets(F.col(f"{src_side}_degree"), self._links_per_shard),
        )
        sharded = edges.select(
            src_side,
            shard.alias("shard"),
            dst_side,
            F.col(f"{dst_side}_degree").alias("degree"),
        )
        return repartition_for_fanout(sharded, src_side, "shard").sortWithinPartitions(
            dst_side
        )

    def _spread(
        self, members: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, float]:
        """Propagate labels to groups and back; return members, groups, cross-community edges and modularity.

        Each cross-community row has the ``count`` of edges from members labelled ``a`` to groups labelled ``b``.
        """
        groups = materialize(
            _get_selected_labels(self._vote(members, "member"), "group")
        )
        gain = F.when(
            F.col("candidate") == F.col("label"),
            F.col("count") - self._votes_by_chance(),
        )
        vote_counts, metrics = materialize_measuring(
            self._vote(groups, "group"), gain=F.sum(gain)
        )
        cross_edges = vote_counts.selectExpr(
            "label AS a", "candidate AS b", "count"
        ).filter("a <> b")
        return (
            _get_selected_labels(vote_counts, "member"),
            groups,
            cross_edges,
            float(metrics["gain"] or 0) / self._total,
        )

    def _vote(self, node_labels: DataFrame, src_side: str) -> DataFrame:
        """Return each destination node's vote ``count`` per ``candidate``, along with the winning ``label``.

        The winner has the most votes in excess of those expected from the label's size. This correction stops a
        high-degree member from collapsing everything into one community. Expected votes are rounded down to a
        multiple of 0.25, and ties go to the larger label so that fragments merge quickly.
        """
        dst_side = _OTHER_SIDE[src_side]
        shard = explode_salt_buckets(
            num_salt_buckets(F.col("degree"), self._links_per_shard)
        )
        src_nodes = lookup_join(
            node_labels,
            materialize(_sum_degrees_by_label(node_labels, "volume")),
            ["label"],
        )
        src_nodes = src_nodes.select(
            src_side, shard.alias("shard"), F.col("label").alias("candidate"), "volume"
        )
        votes = (
            self._links[src_side]
            .join(src_nodes.hint("shuffle_hash"), [src_side, "shard"])
            .drop(src_side, "shard")
        )

        score = F.col("count") - F.floor(4 * self._votes_by_chance()) / 4
        best = F.max(F.struct(score, "volume", "candidate"))
        is_hub = F.col("degree") > self._links_per_shard
        vote_counts = (
            votes.filter(~is_hub).repartition(dst_side).groupBy(*votes.columns).count()
        )
        vote_counts = vote_counts.withColumn(
            "label", best.over(Window.partitionBy(dst_side))["candidate"]
        )
        if dst_side not in self._sides_with_hubs:
            return vote_counts
        hubs = materialize(votes.filter(is_hub).groupBy(*votes.columns).count())
        return vote_counts.union(
            lookup_join(
                hubs,
                hubs.groupBy(dst_side).agg(best["candidate"].alias("label")),
                [dst_side],
            )
        )

    def _votes_by_chance(self) -> Column:
        return F.col("degree") * F.col("volume") / self._total

    def _favourites(self) -> DataFrame:
        """Return each community that gains modularity by merging into a larger one, with its best target (``host``)."""
        pairs = _sum_counts(
            symmetrize_edges(self._crossings).toDF("label", "host", "count"),
            "label",
            "host",
        )
        volumes = _sum_degrees_by_label(self.members, "members").join(
            _sum_degrees_by_label(self.groups, "groups"), "label"
        )
        pairs = lookup_join(pairs, volumes, ["label"])
        pairs = lookup_join(
            pairs, volumes.toDF("host", "other_members", "other_groups"), ["host"]
        )
        gain = (F.col("count") - self._links_by_chance()).alias("gain")
        candidates = pairs.filter(gain > 0).filter(
            "(members, label) < (other_members, host)"
        )
        best = candidates.groupBy("label", "members", "groups").agg(
            F.max(F.struct(gain, "host")).alias("best")
        )
        return best.select("label", "members", "groups", "best.*")

    def _mergers(self, candidates: DataFrame) -> DataFrame:
        """Select the merges to apply in this iteration, each with a lower bound on its ``gain``.

        A candidate that is itself a merge target is deferred. Each target accepts its best candidate, plus any
        other whose gain stays positive in the worst case: all its candidates merge and none are connected to each other.
        """
        targets = candidates.select(F.col("host").alias("label")).distinct()
        eligible = candidates.join(targets, "label", "left_anti")
        target_stats = eligible.groupBy("host").agg(
            F.sum("members").alias("other_members"),
            F.sum("groups").alias("other_groups"),
            F.max(F.struct("gain", "label"))["label"].alias("best"),
        )
        other_volumes = {
            f"other_{side}": F.col(f"other_{side}") - F.col(side)
            for side in ("members", "groups")
        }
        penalty = F.when(F.col("label") == F.col("best"), 0).otherwise(
            self._links_by_chance()
        )
        joined = lookup_join(eligible, target_stats, ["host"]).withColumns(
            other_volumes
        )
        return joined.select(
            "label", "host", (F.col("gain") - penalty).alias("gain")
        ).filter("gain > 0")

    def _links_by_chance(self) -> Column:
        return F.expr("members * other_groups + other_members * groups") / self._total


def _sum_degrees_by_label(node_labels: DataFrame, output_column: str) -> DataFrame:
    return node_labels.groupBy("label").agg(
        F.sum("degree").cast("double").alias(output_column)
    )


def _get_selected_labels(vote_counts: DataFrame, dst_side: str) -> DataFrame:
    return vote_counts.filter("candidate = label").select(dst_side, "degree", "label")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("count").alias("count"))


def _relabel(df: DataFrame, merges: DataFrame, column: str = "label") -> DataFrame:
    joined = lookup_join(
        df, merges.select(F.col("label").alias(column), "host"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("host", column)).drop("host")
