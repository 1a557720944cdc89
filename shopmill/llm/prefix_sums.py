"""Distributed prefix sums over groups of any size.

Rows are ordered by a uniform 64-bit hash, whose leading bits split each group into evenly sized
range buckets. A prefix sum over the bucket totals gives each bucket a base offset, to which it adds
its own running sum. No task processes more than one bucket or one total per bucket, and the result
does not depend on the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from shopmill.operators.skew import get_shuffle_partitions


def range_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Map a hash to an order-preserving bucket id, with 1-2 buckets per shuffle partition."""
    return shiftright(hash_col, 64 - get_shuffle_partitions(spark).bit_length())


def exclusive_prefix_sum(
    value: Column | str, partition_cols: Sequence[str], order: str
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition, whose size must be bounded."""
    window = Window.partitionBy(*partition_cols).orderBy(order)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def with_offsets(
    df: DataFrame, group_col: str, levels: Sequence[str], total_col: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``total_col`` per group, ordered by ``levels``.

    Levels are summed one at a time, so window size is bounded by the cardinality of a single level.
    """
    *outer_levels, inner_level = levels
    local_offsets = df.withColumn(
        "offset",
        exclusive_prefix_sum(total_col, [group_col, *outer_levels], inner_level),
    )
    if not outer_levels:
        return local_offsets
    subtotals = df.groupBy(group_col, *outer_levels).agg(
        F.sum(total_col).alias(total_col)
    )
    base_offsets = with_offsets(subtotals, group_col, outer_levels, total_col).select(
        group_col, *outer_levels, col("offset").alias("base")
    )
    joined = local_offsets.join(base_offsets, [group_col, *outer_levels])
    return joined.withColumn("offset", col("base") + col("offset")).drop("base")
