"""Operators for hierarchies of any depth, stored as an adjacency list of ``node`` and ``parent``.

Both operators use pointer doubling: each node stores a ``next`` pointer to its first unvisited
ancestor, and every iteration appends that ancestor's path segment to its own. A depth of a million
takes twenty iterations, and there is never more than one row per node. A path is active until it
reaches a null or unknown parent. Cycles are allowed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from shopmill.operators.skew import find_hot_keys, salted_join
from shopmill.sources.scratch import discard, materialize_with_metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and the ``hops`` to it; null if it reaches a cycle."""
    paths, n_active = _materialize_paths(
        nodes.select(
            "node",
            col("parent").alias("next"),
            col("node").alias("root"),
            lit(0).cast("bigint").alias("hops"),
        )
    )
    updates = {
        "root": coalesce("ahead.root", "root"),
        "hops": col("hops") + coalesce(col("ahead.hops") + 1, lit(0)),
    }
    # Depths are contiguous, so if no path terminates in an iteration, only cyclic paths remain.
    previous_n_active = None
    while n_active not in (0, previous_n_active):
        previous_n_active = n_active
        paths, n_active = _materialize_paths(
            _double_paths(paths, n_active, updates), replacing=paths
        )

    reached_root = col("next").isNull()
    return paths.select(
        "node", *(when(reached_root, col(name)).alias(name) for name in updates)
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the ``measures`` over each ``node`` and its descendants, counting each node once."""
    initial_paths, n_active = _materialize_paths(
        nodes.select(
            "node", col("parent").alias("next"), col("node").alias("least"), *measures
        )
    )
    paths = initial_paths
    path_length = 1
    previous_n_active = None
    # Every active path has entered its cycle once the path length reaches the active path count.
    while n_active and (n_active != previous_n_active or path_length < n_active):
        # Sums may overflow on a cycle. Tolerate this, since those values are replaced below.
        incoming_totals = paths.groupBy(col("next").alias("node")).agg(
            struct(*(try_sum(name).alias(name) for name in measures)).alias("arriving")
        )
        updated_measures = {
            name: when(isnull("arriving"), col(name)).otherwise(
                try_add(name, f"arriving.{name}")
            )
            for name in measures
        }
        doubled_paths = _double_paths(
            paths, n_active, {"least": least("least", "ahead.least")}
        )
        path_length = 2 * path_length
        previous_n_active = n_active
        paths, n_active = _materialize_paths(
            doubled_paths.join(incoming_totals, "node", "left")
            .withColumns(updated_measures)
            .drop("arriving"),
            replacing=None if paths is initial_paths else paths,
        )

    totals = paths.select("node", *measures)
    if not n_active:
        return totals
    cycle_totals = _compute_cycle_totals(
        paths, n_active, initial_paths.select("node", *measures)
    )
    return totals.join(cycle_totals, "node", "left_anti").unionByName(cycle_totals)


def _materialize_paths(
    paths: DataFrame, replacing: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Materialize the paths and count those that are still active."""
    materialized, metrics = materialize_with_metrics(paths, n_open=count("next"))
    if replacing is not None:
        discard(replacing)
    return materialized, metrics["n_open"]


def _join_next_node(
    paths: DataFrame, n_active: int, columns: Sequence[str]
) -> DataFrame:
    """Return the active paths, each with the ``columns`` of its next node in the struct ``ahead``."""
    active_paths = paths.filter(col("next").isNotNull())
    next_nodes = paths.select(
        struct(*columns).alias("ahead"), col("node").alias("next")
    )
    return salted_join(
        active_paths,
        next_nodes,
        ["next"],
        hot=find_hot_keys(active_paths, ["next"], n_active),
    )


def _double_paths(
    paths: DataFrame, n_active: int, updates: Mapping[str, Column]
) -> DataFrame:
    """Extend each active path with its next node's path, merging their columns using ``updates``."""
    extended_paths = _join_next_node(paths, n_active, ["next", *updates])
    extended_paths = extended_paths.withColumns(
        {**updates, "next": col("ahead.next")}
    ).drop("ahead")
    return paths.filter(col("next").isNull()).unionByName(extended_paths)


def _compute_cycle_totals(
    paths: DataFrame, n_active: int, node_measures: DataFrame
) -> DataFrame:
    """For each node on a cycle, sum ``node_measures`` over the cycle and all its descendants."""
    cyclic_paths = _join_next_node(paths, n_active, ["least"]).select(
        "node", "next", col("ahead.least").alias("loop")
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in node_measures.columns if name != "node"
    ]
    cycle_totals = (
        cyclic_paths.join(node_measures, "node").groupBy("loop").agg(*agg_exprs)
    )
    cycle_nodes = cyclic_paths.select(col("next").alias("node"), "loop").distinct()
    return salted_join(
        cycle_nodes,
        cycle_totals,
        ["loop"],
        hot=find_hot_keys(cycle_nodes, ["loop"], n_active),
    ).drop("loop")
