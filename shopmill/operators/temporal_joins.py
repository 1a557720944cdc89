"""Temporal joins that use running aggregates over sorted rows instead of pairwise range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, when

from shopmill.operators.stacking import union_by_name
from shopmill.operators.timeline import Aggregate, Timeline


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    tie_breaker: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right row, without its join keys, is added as the struct column ``match``, which is null if
    there is no match. Timestamp ties are resolved by the greatest ``tie_breaker``. Null keys and
    timestamps never match. Duplicate rows are dropped.
    """
    value_cols = [
        column
        for column in right.columns
        if column not in (*keys, time_col, tie_breaker)
    ]
    candidates = right.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(time_col, tie_breaker, *value_cols).alias("match")
    )
    combined = union_by_name(left, candidates).withColumn("_is_left", isnull("match"))
    matched = _running_aggregate(combined, keys, [time_col, "_is_left"], "match", F.max)
    return matched.filter("_is_left").drop("_is_left")


def count_preceding(
    df: DataFrame,
    is_counted: Column,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Return the rows not matching ``is_counted``, each with a count of preceding rows that do.

    The window is ``[time_col - lookback, time_col)`` within the row's key. The count is the
    difference between a running count at the window's end and at its start. Keys and timestamps
    must not be null. Duplicate rows count once.
    """
    sign = col("_sign")
    signs = when(is_counted, lit([0])).otherwise(lit([-1, 1]))
    sweep_points = (
        df.withColumn("_sign", explode(signs))
        .withColumn(
            "_moment", when(sign < 0, col(time_col) - lookback).otherwise(col(time_col))
        )
        .withColumn(output_col, (sign == 0).cast("bigint"))
    )
    # Window boundary rows add 0, so they sort before counted rows with the same timestamp.
    return (
        _running_aggregate(
            sweep_points, keys, ["_moment", output_col], output_col, F.sum
        )
        .filter(sign != 0)
        .groupBy(df.columns)
        .agg(F.sum(sign * coalesce(output_col, lit(0))).alias(output_col))
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    aggregate: Aggregate,
) -> DataFrame:
    """Replace a column with its aggregate over the preceding rows; ties are ordered arbitrarily."""
    df = df.withColumn("_tie", F.hash(*df.columns))
    timeline = Timeline(df, keys, [*order, "_tie"])
    return timeline.before(df, column, aggregate, col(column)).drop("_tie")
