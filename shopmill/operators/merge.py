"""Merge a batch into a stored table, reading and writing only the affected partitions.

Each merge is a single atomic commit, so readers see all of a batch or none of it. Rows with the
same key must always belong to the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopmill.operators.ranking import get_latest_records
from shopmill.sources.scratch import discard
from shopmill.sources.tables import Table


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Upsert ``rows``, keeping the existing or incoming row with the greatest ``order`` per key.

    The operation is idempotent, and the result does not depend on batch order.
    """
    _merge(table, rows, lambda df: get_latest_records(df, keys, order), progress=None)


def accumulate(
    table: Table,
    deltas: DataFrame,
    count_column: str,
    sum_columns: Sequence[str],
    progress: Any,
) -> None:
    """Add the count and sum deltas to the stored rows that match on all other columns.

    Deltas may be negative, and rows whose count reaches zero are deleted. This is not idempotent,
    so ``progress`` is committed with the rows to let the caller track what has been applied.
    """
    _merge(
        table, deltas, lambda df: net_deltas(df, count_column, sum_columns), progress
    )


def net_deltas(
    deltas: DataFrame, count_column: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures, grouping by all other columns, and drop groups with a net count of zero."""
    measures = [count_column, *sum_columns]
    keys = [column for column in deltas.columns if column not in measures]
    agg_exprs = [F.sum(column).alias(column) for column in measures]
    return deltas.groupBy(keys).agg(*agg_exprs).filter(col(count_column) != 0)


def apply_new_log_rows(
    totals: Table,
    log: Table,
    compute_deltas: Callable[[DataFrame], DataFrame],
    count_column: str,
    sum_columns: Sequence[str] = (),
) -> None:
    """Compute deltas for newly appended log rows and :func:`accumulate` them into ``totals``.

    ``totals`` records the last log version applied. If a job fails between writing the log and the
    totals, the next call catches up. Repeated calls are idempotent.
    """
    new_rows = log.read_written_since(totals.progress or 0)
    accumulate(
        totals,
        compute_deltas(new_rows),
        count_column,
        sum_columns,
        progress=log.version,
    )


def _merge(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Any,
) -> None:
    if not table.exists:
        table.replace(merge_fn(rows), progress)
    elif table.partition_by is None:
        table.replace(merge_fn(table.read().unionByName(rows)), progress)
    else:
        batch, partitions = table.stage(rows)
        table.replace_partitions(
            merge_fn(table.read(partitions).unionByName(batch)), partitions, progress
        )
        discard(batch)
