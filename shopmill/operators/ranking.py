"""Latest-record and top-k selection per key, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Nulls sort lowest."""
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    latest_records = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("_latest")
    )
    return latest_records.select(*keys, "_latest.*").select(df.columns)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows for each key, with their 1-based rank in ``rank_column``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task shuffles
    only its local top ``k`` rows per key, so key skew is not a problem.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)
