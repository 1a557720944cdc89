"""Helpers for merging UTF-8 byte spans per document and removing or replacing them in text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from shopmill.llm.corpus import DOC_KEY, utf8_bytes

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_overlapping_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into runs. Both input arrays must be sorted."""
    run_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    run_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return arrays_zip(run_starts, run_ends).cast(SPANS_TYPE)


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge (``start``, ``end``) rows into one ``runs`` array per document."""
    bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    bounds_by_doc = (
        spans.repartition(*DOC_KEY)
        .groupBy(DOC_KEY)
        .agg(struct(*bounds).alias("bounds"))
    )
    runs = evaluate_once(
        col("bounds"),
        lambda offsets: merge_overlapping_spans(offsets.starts, offsets.ends),
    )
    return bounds_by_doc.select(*DOC_KEY, runs.alias("runs"))


def runs_or_empty(runs: Column | str) -> Column:
    """Return ``runs``, or an empty array if it is null."""
    return coalesce(runs, array().cast(SPANS_TYPE))


def total_length(runs: Column | str) -> Column:
    return aggregate(
        runs, lit(0).cast("long"), lambda acc, run: acc + run.end - run.start
    )


def replace_runs(
    text: Column | str, runs: Column | str, replacement: str = ""
) -> Column:
    """Replace each run with ``replacement`` and return bytes. Runs must be sorted and disjoint."""

    def apply_replacement(inputs: Column) -> Column:
        starts = array_prepend(inputs.runs.end, 0)
        ends = array_append(inputs.runs.start, length(inputs.data))
        retained_parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(inputs.data, start + 1, end - start),
        )
        return array_join(retained_parts.cast("array<string>"), replacement).cast(
            "binary"
        )

    return evaluate_once(
        struct(utf8_bytes(text).alias("data"), runs_or_empty(runs).alias("runs")),
        apply_replacement,
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), func)[0]
