"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores a pair of blocks.
Tasks emit a histogram per query instead of raw scores. The merged histograms identify the bin that
contains the k-th score, and the next pass subdivides it. Once that score is known, a final pass
emits the matches at or above it. Nothing is broadcast or collected, regardless of the query count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    sqrt,
    transform,
    when,
)

from shopmill.llm.prefix_sums import exclusive_prefix_sum
from shopmill.llm.steps import checkpoint, checkpoint_with_metrics
from shopmill.operators.ranking import top_k

# Scores are clamped to this magnitude so that their differences fit in 64 bits.
MAX_SCORE = 2**60
MAX_EXACT_DOUBLE_INT = 2**53
MAX_HISTOGRAM_BITS = 8
QUERY_BATCH_SIZE = 128


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize a vector to integers as ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x.cast("double")) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def top_k_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches
    (same ID) are excluded. Ties are broken by ascending ID, and if there are fewer than ``k``
    candidates, all are returned. Vectors of different lengths are zero-padded.

    Scores are exact up to :data:`MAX_SCORE`. Rows with a null ID, vector or component are dropped.
    Rows are deduplicated by ID, keeping the greatest vector. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    queries, n_queries, max_query_norm = _checkpoint_valid_vectors(queries)
    candidates, n_candidates, max_candidate_norm = _checkpoint_valid_vectors(candidates)
    bound = min(
        math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)) + 1, MAX_SCORE
    )
    block_counts = [
        max(1, math.ceil(n / block_rows)) for n in (n_queries, n_candidates)
    ]

    # Invariant: a query's k-th score is its `needed`-th highest in [floor, floor + 2**range_bits).
    range_bits = (2 * bound).bit_length()
    searches = queries.withColumns(
        {"floor": lit(-bound).cast("long"), "needed": lit(k)}
    )
    while range_bits:
        step_bits = math.ceil(range_bits / math.ceil(range_bits / MAX_HISTOGRAM_BITS))
        range_bits -= step_bits
        build_histograms = partial(
            _build_score_histograms,
            bound=bound,
            n_bins=2**step_bits,
            bin_bits=range_bits,
        )
        schema = "vec_id long, floor long, needed long, depth long, n long"
        histograms = _map_block_pairs(
            searches, candidates, block_counts, build_histograms, schema
        )
        searches = queries.join(
            checkpoint(_narrow_score_ranges(histograms, 2**step_bits, range_bits)),
            "vec_id",
        )

    schema = "query_id long, vec_id long, score long"
    matches = _map_block_pairs(
        searches,
        candidates,
        block_counts,
        partial(_select_top_scores, bound=bound),
        schema,
    )
    top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _checkpoint_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Checkpoint the valid, deduplicated vectors and return them with their count and max norm."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(isnotnull("vec_id") & forall("vector", isnotnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    result, metrics = checkpoint_with_metrics(
        valid_vectors, n=count("*"), norm=F.max(norm)
    )
    return result, metrics["n"], metrics["norm"] or 0.0


def _map_block_pairs(
    searches: DataFrame,
    candidates: DataFrame,
    block_counts: list[int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every (query block, candidate block) pair."""

    def replicate_to_tiles(df: DataFrame, axis: int) -> DataFrame:
        tile = [explode(sequence(lit(0), lit(n - 1))) for n in block_counts]
        tile[axis] = pmod(F.hash("vec_id"), lit(block_counts[axis]))
        return df.select("*", tile[0].alias("row"), tile[1].alias("column"))

    left, right = (
        replicate_to_tiles(df, axis) for axis, df in enumerate((searches, candidates))
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    return tiles.applyInArrow(
        lambda query_block, candidate_block: func(query_block, candidate_block), schema
    )


def _narrow_score_ranges(
    histograms: DataFrame, n_bins: int, bin_bits: int
) -> DataFrame:
    """Narrow each query's score range to the histogram bin that contains its k-th score."""
    bin_counts = histograms.groupBy("vec_id", "floor", "needed", "depth").agg(
        F.sum("n").alias("n")
    )
    lower_bound = col("floor") + shiftleft(n_bins - 1 - col("depth"), bin_bits)
    remaining_k = col("needed") - exclusive_prefix_sum("n", ["vec_id"], "depth")
    return (
        bin_counts.select(
            "vec_id", lower_bound.alias("floor"), remaining_k.alias("needed")
        )
        .filter("needed > 0")
        .groupBy("vec_id")
        .agg(F.min("floor").alias("floor"), F.min("needed").alias("needed"))
    )


def _iter_score_margins(
    searches: pa.Table, candidates: pa.Table, bound: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query index, candidate indices, ``score - floor``) for scores >= ``floor``."""
    dtype = np.float64 if bound < MAX_EXACT_DOUBLE_INT else np.int64
    matmul = np.matmul if bound < MAX_EXACT_DOUBLE_INT else _saturating_product
    left, right = (
        _to_matrix(table["vector"], dtype) for table in (searches, candidates)
    )
    n_dims = min(left.shape[1], right.shape[1])
    lower_bounds = searches["floor"].to_numpy()
    query_ids = searches["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    for batch_start in range(0, len(left), QUERY_BATCH_SIZE):
        batch_scores = matmul(
            left[batch_start : batch_start + QUERY_BATCH_SIZE, :n_dims],
            right[:, :n_dims].T,
        )
        for row, scores in enumerate(batch_scores.astype(np.int64), batch_start):
            columns = np.flatnonzero(
                (scores >= lower_bounds[row]) & (candidate_ids != query_ids[row])
            )
            yield row, columns, scores[columns] - lower_bounds[row]


def _saturating_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the clamped integer matrix product, using a float64 estimate to detect overflow."""
    estimate = (
        (left.astype(np.float64) @ right)
        .clip(-2 * MAX_SCORE, 2 * MAX_SCORE)
        .astype(np.int64)
    )
    return np.where(abs(estimate) < 2 * MAX_SCORE, left @ right, estimate).clip(
        -MAX_SCORE, MAX_SCORE
    )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_score_histograms(
    searches: pa.Table, candidates: pa.Table, bound: int, n_bins: int, bin_bits: int
) -> pa.Table:
    """Build a descending score histogram per query, pruning bins too low to hold its k-th score."""
    counts = np.zeros((len(searches), n_bins), np.int64)
    for row, _, margins in _iter_score_margins(searches, candidates, bound):
        bins = margins >> bin_bits
        counts[row] = np.bincount(bins[bins < n_bins], minlength=n_bins)[::-1]
    remaining_k = searches["needed"].to_numpy().astype(np.int64)
    rows, depths = np.nonzero(
        (counts > 0) & (counts.cumsum(axis=1) - counts < remaining_k[:, None])
    )
    query_columns = {
        name: searches[name].to_numpy()[rows] for name in ("vec_id", "floor")
    }
    return pa.table(
        {
            **query_columns,
            "needed": remaining_k[rows],
            "depth": depths,
            "n": counts[rows, depths],
        }
    )


def _select_top_scores(
    searches: pa.Table, candidates: pa.Table, bound: int
) -> pa.Table:
    """Return matches above each query's k-th score, plus up to ``needed`` ties in ID order."""
    candidates = candidates.sort_by("vec_id")
    query_ids, lower_bounds, remaining_k = (
        searches[name].to_numpy() for name in ("vec_id", "floor", "needed")
    )
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for row, columns, margins in _iter_score_margins(searches, candidates, bound):
        is_selected = (margins > 0) | (np.cumsum(margins == 0) <= remaining_k[row])
        matches = (
            query_ids[row],
            candidate_ids[columns[is_selected]],
            lower_bounds[row] + margins[is_selected],
        )
        results.append(np.stack(np.broadcast_arrays(*matches)))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
