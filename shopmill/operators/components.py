"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count, and the number of steps grows with the logarithm of a component's size rather than
with its diameter.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from shopmill.operators.skew import find_hot_keys, salted_join
from shopmill.sources.scratch import discard, materialize_with_metrics


def connected_components(
    df: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``component``.

    The smallest node of each component has no row of its own.
    """
    oriented_edges = df.select(
        greatest(source_column, target_column).alias("high"),
        least(source_column, target_column).alias("low"),
    )
    edges, metrics = materialize_with_metrics(
        oriented_edges.filter("high > low").distinct(), n=count("*")
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        previous_edges = edges
        updated_edges = next(steps)(edges, metrics["n"])
        edges, metrics = materialize_with_metrics(
            updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            n=count("*"),
            n_moved=count_if("moved"),
        )
        discard(previous_edges)
        unchanged_steps = 0 if metrics["n_moved"] else unchanged_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _with_min_neighbour(edges: DataFrame, n_edges: int, endpoint: str) -> DataFrame:
    """Add ``least``: the endpoint's smallest neighbour, or null if it has no smaller neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", endpoint)
    )
    return salted_join(
        edges.select("high", "low"),
        min_neighbours,
        [endpoint],
        hot=find_hot_keys(edges, [endpoint], n_edges),
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    return _with_min_neighbour(edges, n_edges, "low").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    is_moved = col("low") != col("least")
    return _with_min_neighbour(edges, n_edges, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )
