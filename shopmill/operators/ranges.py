"""Range predicates for skipping stored data that cannot match a batch.

Parquet keeps min/max statistics for every file and page. A predicate made of a few ranges is pushed
down to the scan, which then reads only the pages that overlap them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

MAX_RANGES = 64
MIN_SKIPPED_SHARE = 0.25
ID_BINS = 4096


def range_filter(
    column: str,
    ranges: Iterable[tuple[int, int]],
    to_literal: Callable[[int], Column] = lit,
) -> Column:
    """Build a predicate matching the inclusive ranges, merging across gaps not worth skipping."""
    ranges = sorted(ranges)
    if not ranges:
        return lit(False)
    lower_bound = ranges[0][0]
    upper_bound = ranges[-1][1]
    gaps = [
        (left[1], right[0]) for left, right in pairwise(ranges) if left[1] < right[0]
    ]
    skipped_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    if sum(high - low for low, high in skipped_gaps) < MIN_SKIPPED_SHARE * (
        upper_bound - lower_bound
    ):
        skipped_gaps = []
    endpoints = [
        lower_bound,
        *(endpoint for gap in sorted(skipped_gaps) for endpoint in gap),
        upper_bound,
    ]
    bounds = zip(endpoints[::2], endpoints[1::2])
    return reduce(
        or_,
        (
            col(column).between(to_literal(low), to_literal(high))
            for low, high in bounds
        ),
    )


def id_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate matching every id in the batch, with few false positives if it is small."""
    min_id, max_id = batch.agg(F.min(column), F.max(column)).first()
    bin_width = ((max_id or 0) - (min_id or 0)) // ID_BINS + 1
    bins = batch.dropna(subset=column).groupBy(
        call_function("div", col(column), lit(bin_width))
    )
    return range_filter(
        column, (row[1:] for row in bins.agg(F.min(column), F.max(column)).collect())
    )
