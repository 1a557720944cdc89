"""Skew-resistant running aggregates per key that split hot keys across tasks.

A window partitioned by key sorts all rows of a key in one task. Here each hot key is
range-partitioned at split points taken from a sample. Each range is its own window partition and
starts with one carry-in row, the aggregate of all preceding ranges, so the result is identical to
that of a plain window. Other keys are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    cume_dist,
    desc,
    get,
    isnotnull,
    isnull,
    rand,
    size,
    sort_array,
    struct,
    when,
)

from shopmill.operators.skew import (
    deduplicate_hot_ids,
    find_hot_keys_in_sample,
    is_hot,
    sample_keys,
    mark_hot_keys,
)
from shopmill.operators.stacking import union_by_name
from shopmill.sources.scratch import cached, materialize, materialize_with_metrics

SAMPLED_ROWS_PER_SPLIT = 50

Aggregate = Callable[[Column], Column]
SortDirection = Callable[[str], Column]


class Timeline:
    """The ordering of rows within each key, with split points for the hot keys.

    ``reference_df`` is only sampled, so pass the cheapest DataFrame with the same distribution as
    the rows to be processed. With no ``keys``, all rows form a single sequence. Rows that tie on
    ``order`` cannot be split, so it should end with a tie-breaker column.

    Every method drops duplicate rows, reusing the shuffle that the window needs.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        with cached(sample_keys(reference_df.select(*keys, *order))) as sample:
            self._hot = find_hot_keys_in_sample(sample, keys)
            if self._hot:
                self._much_copied = find_hot_keys_in_sample(sample, [*keys, *order])
                self._cuts, self._n_cuts = self._choose_cuts(sample)

    def before(
        self, df: DataFrame, output_col: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add ``output_col``: the aggregate of ``value`` over the key's preceding rows, or null.

        The aggregate must be able to merge its partial results, as ``sum``, ``min`` and ``max`` do.
        """
        return self._running(df, output_col, aggregate, value, asc)

    def after(
        self, df: DataFrame, output_col: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Like :meth:`before`, but over the key's following rows."""
        return self._running(df, output_col, aggregate, value, desc)

    def previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add struct ``output_col`` with the sort key and ``columns`` of the key's previous row."""
        return self.before(df, output_col, F.max, struct(*self.order, *columns))

    def _position(self) -> Column:
        return struct(*self.keys, *self.order)

    def _choose_cuts(self, sample: DataFrame) -> tuple[DataFrame, int]:
        """Return the split points, a few per shuffle partition, as one sorted array with its size.

        They are materialized so that every stage and every retry partitions the rows identically.
        """
        sample_fraction = (
            col("_hot.pieces") * SAMPLED_ROWS_PER_SPLIT / col("_hot.sampled_rows")
        )
        quantile = cume_dist().over(Window.partitionBy("_hot").orderBy("_position"))
        split_points = (
            mark_hot_keys(sample, self.keys, self._hot)
            .filter(rand(seed=1) < sample_fraction)
            .select("_hot", self._position().alias("_position"))
            .withColumn("_piece", ceil(quantile * col("_hot.pieces")))
            .groupBy("_hot", "_piece")
            .agg(F.max("_position").alias("cut"))
            .agg(sort_array(collect_list("cut")).alias("cuts"))
        )
        materialized, metrics = materialize_with_metrics(
            split_points, n_cuts=F.max(size("cuts"))
        )
        return materialized, metrics["n_cuts"]

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add ``_piece``: the number of split points below a hot key's row, by binary search."""
        start = when(is_hot(self.keys, self._hot), 0)
        df = df.withColumns({"_cuts": self._cuts.scalar(), "_piece": start})
        range_id = col("_piece")
        for bit in reversed(range(self._n_cuts.bit_length())):
            is_after_split = get("_cuts", range_id + (2**bit - 1)) < self._position()
            df = df.withColumn(
                "_piece", when(is_after_split, range_id + 2**bit).otherwise(range_id)
            )
        return df.drop("_cuts")

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        aggregate: Aggregate,
        value: Column,
        direction: SortDirection,
    ) -> DataFrame:
        def aggregate_preceding(
            column: Column, partition_cols: list[str], order: list[Column]
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        order = [direction(column) for column in self.order]
        if not self._hot:
            deduplicated = _deduplicate_within_partition(df, self.keys)
            return deduplicated.withColumn(
                output_col, aggregate_preceding(value, self.keys, order)
            )

        # The input is read twice and may be expensive to recompute.
        df = materialize(df)
        range_keys = [*self.keys, "_piece"]
        hot_rows = df.filter(is_hot(self.keys, self._hot))
        ignores_duplicates = aggregate in (F.min, F.max)
        carry_in_rows = (
            self._with_piece(hot_rows if ignores_duplicates else hot_rows.distinct())
            .groupBy(range_keys)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried",
                aggregate_preceding(col("_carried"), self.keys, [direction("_piece")]),
            )
            .filter(isnotnull("_carried"))
        )
        input_rows = deduplicate_hot_ids(
            df, [*self.keys, *self.order], self._much_copied
        )
        is_input_row = isnull("_carried")
        return (
            _deduplicate_within_partition(
                union_by_name(self._with_piece(input_rows), carry_in_rows), range_keys
            )
            .withColumn(
                output_col,
                aggregate_preceding(
                    coalesce("_carried", value), range_keys, [is_input_row, *order]
                ),
            )
            .filter(is_input_row)
            .drop("_piece", "_carried")
        )


def _deduplicate_within_partition(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Drop duplicates, leaving the rows partitioned for a window over ``partition_cols``."""
    return (df.repartition(*partition_cols) if partition_cols else df).distinct()
