"""Graph algorithms as iterative joins. Steps are materialized to keep plans and lineage short."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.operators.joins import choose_join, join_spread, lookup
from tripmart.session import materialize, shuffle_partitions

PAGE_RANK_STEPS_PER_PLAN = 4


def _store_and_count(rows: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS matches"))
    )
    return materialized, observation.get["matches"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (src, dst) with its ``component``.

    Nodes are 64-bit integers, and the label is one of the component's nodes. Nodes that have
    only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the nearby node with the lowest hash, which may be
    itself. The graph shrinks by a constant factor each time, so even a long chain takes a
    logarithmic number of iterations.
    """
    contractions = []
    join = join_spread
    for iteration in count():
        canonical_edges = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, edge_count = _store_and_count(canonical_edges.distinct())
        if not edge_count:
            break
        merge_targets = materialize(_find_merge_targets(edges, seed=iteration))
        # The graph only shrinks, so skip the size check once its nodes fit in a broadcast.
        join = choose_join(merge_targets) if join is join_spread else join
        contractions.append((merge_targets, join))
        for endpoint in ("src", "dst"):
            edges = join(
                edges, merge_targets.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    if not contractions:
        return edges.toDF("node", "component")
    # Resolving the contractions in reverse order keeps all but one of the joins small.
    labels, join = contractions.pop()
    for merge_targets, next_join in reversed(contractions):
        resolved = join(
            merge_targets, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
        labels, join = materialize(labels), next_join
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node reachable within any single Arrow batch of edges.

    This always covers its direct neighbours. Searching the whole batch avoids a long tail of
    iterations with very few remaining edges.
    """

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    # Nested so that it is pickled by value and executors do not need the package installed.
    def find_batch_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            nodes, first_indices, node_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            hash_order = np.argsort(hashes[first_indices])
            src, dst = np.argsort(hash_order)[node_indices].reshape(2, -1)
            nodes, root = nodes[hash_order], np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                lower, higher = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "candidate": nodes[root]})

    return (
        edges.select("src", "dst", hash_node("src"), hash_node("dst"))
        .mapInArrow(find_batch_components, "node bigint, candidate bigint")
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("component"))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed ``edges`` (src, dst, cost).

    Requires at most one edge per pair and positive costs. Each reachable pair of distinct nodes
    gets its lowest ``cost``, the fewest ``hops`` at that cost, and the ``fewest_hops`` at any cost.

    Only the frontier, the paths that improved in the last iteration, is extended. While it has
    more rows than there are edges, its paths grow by one edge. Otherwise they are joined to all
    known paths, which doubles their length, so a long chain takes logarithmically many iterations.
    """
    cost_type = edges.schema["cost"].dataType
    direct_paths = edges.filter("src != dst").selectExpr(
        "src", "dst", "cost", "1 AS hops", "1 AS fewest_hops"
    )
    direct_paths, edge_count = _store_and_count(direct_paths)
    known_paths = direct_paths
    improved_paths = direct_paths
    improved_count = edge_count
    while improved_count:
        extensions = known_paths if improved_count <= edge_count else direct_paths
        extensions = extensions.toDF(
            "dst", "next", "next_cost", "next_hops", "next_fewest"
        )
        # The join has a high fan-out, so repartition by source even if the frontier is small.
        # All candidates for a pair are then produced in one task and reduced before the shuffle.
        frontier = improved_paths.repartition(
            shuffle_partitions(edges.sparkSession), "src"
        )
        candidate_paths = (
            lookup(frontier, extensions, ["dst"])
            .filter("src != next")
            .select(
                "src",
                F.col("next").alias("dst"),
                F.expr("cost + next_cost").cast(cost_type).alias("cost"),
                F.expr("hops + next_hops AS hops"),
                F.expr("fewest_hops + next_fewest AS fewest_hops"),
            )
        )
        best_paths, improved_count = _store_and_count(
            _merge_shortest_paths(known_paths, candidate_paths), "improved"
        )
        known_paths = best_paths.drop("improved")
        improved_paths = best_paths.filter("improved").drop("improved")
    return known_paths


def _merge_shortest_paths(
    known_paths: DataFrame, candidate_paths: DataFrame
) -> DataFrame:
    """Return the best known or candidate path per pair, flagging whether it ``improved``."""
    is_known = F.col("is_known")
    cost_and_hops = F.struct("cost", "hops")
    return (
        known_paths.withColumn("is_known", F.lit(True))
        .unionByName(candidate_paths.withColumn("is_known", F.lit(False)))
        .groupBy("src", "dst")
        .agg(
            F.min(cost_and_hops).alias("price"),
            F.min("fewest_hops").alias("fewest_hops"),
            F.min(F.when(is_known, cost_and_hops)).alias("old_price"),
            F.min(F.when(is_known, F.col("fewest_hops"))).alias("old_fewest"),
        )
        .selectExpr(
            "src",
            "dst",
            "price.*",
            "fewest_hops",
            "NOT (price <=> old_price AND fewest_hops <=> old_fewest) AS improved",
        )
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` of the directed ``edges`` (src, dst, weight).

    Scores start uniform and sum to 1. A node distributes its score in proportion to its outgoing
    edge weights; a dangling node (no outgoing edges) distributes it uniformly over all nodes.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (src, outflow)")
    nodes, node_count = _store_and_count(
        endpoints.groupBy("src").agg(F.sum("outflow").alias("outflow"))
    )
    transitions = _build_transition_edges(
        edges, nodes, even_share=1 / max(node_count, 1)
    )
    join = choose_join(nodes)

    # The virtual node (null src) also distributes the teleport probability, 1 - damping.
    contribution = F.expr(
        f"share * ({damping}D * score + if(src IS NULL, 1 - {damping}D, 0))"
    )
    scores = transitions.filter("src IS NULL").selectExpr(
        "dst AS src", "share AS score"
    )
    for step in range(1, iterations + 1):
        new_scores = (
            join(transitions, scores, ["src"], null_safe=True)
            .groupBy("dst")
            .agg(F.sum(contribution))
        )
        scores = new_scores.toDF("src", "score")
        if step % PAGE_RANK_STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores.filter("src IS NOT NULL").toDF("node", "score")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, even_share: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``src`` to each ``dst``.

    Null is a virtual node. It receives a copy of every contribution to a dangling node, so it
    always holds their total score, and redistributes it uniformly. Each iteration then takes one
    join and one sum, with no separate action to collect the dangling total.
    """
    weighted_edges = lookup(edges, nodes, ["src"]).selectExpr(
        "src", "dst", "weight / outflow AS share"
    )
    teleport_edges = nodes.select(
        F.col("src").alias("dst"), F.lit(even_share).alias("share")
    )
    transitions = weighted_edges.unionByName(teleport_edges, allowMissingColumns=True)
    dangling_nodes = nodes.filter("outflow IS NULL").selectExpr("src AS dst")
    dangling_shares = (
        lookup(transitions, dangling_nodes, ["dst"])
        .groupBy("src")
        .agg(F.sum("share").alias("share"))
    )
    return materialize(
        transitions.unionByName(dangling_shares, allowMissingColumns=True)
    )
