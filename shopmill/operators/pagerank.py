"""PageRank over a weighted, directed graph.

Teleportation and dangling nodes contribute the same rank to every node. That contribution is stored
in one virtual node, the hub, and a node's score is its own rank plus the hub's. Each iteration is
then a single join and aggregation, with no global sum to collect in between, so several iterations
run as one query plan and reuse one shuffle of the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from shopmill.operators.skew import find_hot_keys, salted_join
from shopmill.sources.scratch import discard, materialize, materialize_with_count

ITERATIONS_PER_PLAN = 5


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node``'s ``score``, given one (``source``, ``target``, ``weight``) row per edge.

    Scores are initialized uniformly and always sum to 1. A node without outgoing edges distributes
    its score evenly across all nodes.
    """
    edges, n_edges = materialize_with_count(edges)
    endpoints = edges.select("source", "weight").union(
        edges.select("target", lit(None))
    )
    nodes, n_nodes = materialize_with_count(
        endpoints.groupBy("source").agg(F.sum("weight").alias("out"))
    )
    uniform_prob = 1 / max(n_nodes, 1)

    edge_transitions = salted_join(
        edges, nodes, ["source"], hot=find_hot_keys(edges, ["source"], n_edges)
    ).select("source", "target", (damping * col("weight") / col("out")).alias("share"))
    teleport_prob = when(isnull("out"), 1.0).otherwise(1 - damping)
    hub_transitions = nodes.select("source", lit(None), teleport_prob * uniform_prob)
    transitions, n_transitions = materialize_with_count(
        _with_flows_from_hub(edge_transitions.union(hub_transitions))
    )
    hot_keys = find_hot_keys(transitions, ["source"], n_transitions)

    ranks = transitions.filter(isnull("source.id") & isnull("target.id")).select(
        "source", lit(uniform_prob).alias("amount")
    )
    for start_iteration in range(0, iterations, ITERATIONS_PER_PLAN):
        previous_ranks = ranks
        for _ in range(min(ITERATIONS_PER_PLAN, iterations - start_iteration)):
            ranks = (
                salted_join(transitions, ranks, ["source"], "inner", hot_keys)
                .groupBy(col("target").alias("source"))
                .agg(F.sum(col("share") * col("amount")).alias("amount"))
            )
        ranks = materialize(ranks)
        discard(previous_ranks)

    hub_rank = ranks.filter(isnull("source.id")).select("amount").scalar()
    return (
        nodes.select(col("source").alias("node"))
        .join(ranks.select(col("source.id").alias("node"), "amount"), "node", "left")
        .select("node", (coalesce("amount", lit(0.0)) + hub_rank).alias("score"))
    )


def _with_flows_from_hub(transitions: DataFrame) -> DataFrame:
    """Add the hub's outgoing transitions: the sums per target, as the hub represents every node.

    The hub's id is null, so ids are wrapped in structs to make joins on them null-safe.
    """

    def wrap_id(endpoint: str) -> Column:
        return struct(col(endpoint).alias("id")).alias(endpoint)

    hub_transitions = transitions.groupBy("target").agg(F.sum("share").alias("share"))
    all_transitions = transitions.unionByName(hub_transitions, allowMissingColumns=True)
    return all_transitions.select(wrap_id("source"), wrap_id("target"), "share")
