"""Column-level data profiling for the raw feeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shopmill.operators.skew import get_shuffle_partitions
from shopmill.operators.stacking import union_by_name
from shopmill.session import overriding, get_setting_bytes
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import new_scratch_path

PROFILED_FEEDS = (
    "activity_log",
    "shop_orders",
    "order_lines",
    "accounts",
    "account_updates",
)
# Strings at least as long as a SHA-256 hex digest are replaced by their digest before the shuffle.
DIGEST_LENGTH = 64
NUMERIC_TYPE = "decimal(38,2)"
# A distinct value takes a few bytes on disk but about 100 bytes during aggregation. A task with
# this much input therefore needs a few hundred MB, which matches Spark's default memory per task.
TASK_BYTES = 16 * 1024 * 1024
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def feed_column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Profile null count, cardinality, skew and range for every column of the raw feeds.

    Struct fields are profiled as columns. Values are compared exactly and duplicate rows are
    counted. Reports min and max for numbers and timestamps, and max length for strings. Each feed
    is scanned once, and empty feeds still get profile rows. Writes and returns the ``profile`` table.

    Input per task is capped at about ``task_bytes``, or one row group if that is larger. Increase
    it to run fewer, larger tasks on executors with more memory per core.
    """
    output_dir = output_dir or new_scratch_path(spark, "feed_column_profile")
    feeds = {name: read_feed(spark, data_dir, name) for name in PROFILED_FEEDS}
    columns = [
        (name, *leaf) for name, feed in feeds.items() for leaf in _leaves(feed.schema)
    ]
    tables, column_names, data_types = map(list, zip(*columns))
    values = union_by_name(
        *(_unpivot_feed(feed, tables.index(name)) for name, feed in feeds.items())
    )
    value_counts = values.groupBy(values.drop("n").columns).agg(F.sum("n").alias("n"))
    profile = _summarize_columns(value_counts, data_types).select(
        get(lit(tables), "column_id").alias("table_name"),
        get(lit(column_names), "column_id").alias("column_name"),
        "*",
    )
    with _limit_task_size(spark, feeds.values(), task_bytes):
        return publish(profile.drop("column_id"), f"{output_dir}/profile")


@contextmanager
def _limit_task_size(
    spark: SparkSession, feeds: Iterable[DataFrame], task_bytes: int
) -> Iterator[None]:
    """Cap the input size per task and use at least as many shuffle partitions as scan partitions."""
    size_overrides = {
        key: min(task_bytes, get_setting_bytes(spark, key))
        for key in TASK_SIZE_SETTINGS
    }
    with overriding(spark, size_overrides):
        n_scan_partitions = sum(feed.rdd.getNumPartitions() for feed in feeds)
        n_partitions = max(n_scan_partitions, get_shuffle_partitions(spark))
        with overriding(spark, dict.fromkeys(PARTITION_SETTINGS, n_partitions)):
            yield


def _summarize_columns(
    value_counts: DataFrame, data_types: list[DataType]
) -> DataFrame:
    """Aggregate value counts into one row per column. ``data_types`` is indexed by column id."""

    def field_for_type(field_name: str, target_type: type[DataType]) -> Column:
        ids = [
            column_id
            for column_id, dtype in enumerate(data_types)
            if isinstance(dtype, target_type)
        ]
        return when(col("column_id").isin(ids), col(field_name))

    is_null = isnull("number") & isnull("moment") & isnull("text")
    integer = field_for_type("number", IntegralType)
    decimal = field_for_type("text", DecimalType).cast(NUMERIC_TYPE)
    return value_counts.groupBy("column_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n"))).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.max(when(is_null, 0).otherwise(col("n"))).alias("n_most_common"),
        coalesce(F.min(integer).cast(NUMERIC_TYPE), F.min(decimal)).alias("min_number"),
        coalesce(F.max(integer).cast(NUMERIC_TYPE), F.max(decimal)).alias("max_number"),
        F.min("moment").alias("min_ts"),
        F.max("moment").alias("max_ts"),
        F.max(field_for_type("number", StringType)).cast("int").alias("max_length"),
    )


def _unpivot_feed(feed: DataFrame, first_column_id: int) -> DataFrame:
    """Unpivot the feed to one row per value, plus a zero-count null placeholder per column."""
    columns = list(enumerate(_leaves(feed.schema), first_column_id))
    values = [
        _build_value_struct(i, dtype, col(name), 1) for i, (name, dtype) in columns
    ]
    placeholders = [
        _build_value_struct(i, dtype, lit(None).cast(dtype), 0)
        for i, (_, dtype) in columns
    ]
    return union_by_name(
        feed.select(inline(array(values))),
        feed.sparkSession.range(1, numPartitions=1).select(inline(array(placeholders))),
    )


def _leaves(dtype: DataType, *path: str) -> list[tuple[str, DataType]]:
    if not isinstance(dtype, StructType):
        return [(".".join(path), dtype)]
    return [
        leaf for field in dtype for leaf in _leaves(field.dataType, *path, field.name)
    ]


def _build_value_struct(
    column_id: int, dtype: DataType, value: Column, count: int
) -> Column:
    """Build a struct with the value in ``number``, ``moment`` or ``text``, depending on its type.

    The struct is kept narrow because each task holds one per distinct value in memory. For strings,
    ``number`` stores the length. Decimals are stored in ``text`` because a maximum-precision
    decimal field would take 24 bytes in every row, even when null.
    """
    value_fields = dict.fromkeys(("number", "moment", "text"), lit(None))
    if isinstance(dtype, IntegralType):
        value_fields["number"] = value.cast("bigint")
    elif isinstance(dtype, DecimalType):
        value_fields["text"] = value.cast(NUMERIC_TYPE).cast("string")
    elif isinstance(dtype, TimestampNTZType):
        value_fields["moment"] = value
    elif isinstance(dtype, StringType):
        value_fields["number"] = length(value)
        value_fields["text"] = when(
            value_fields["number"] < DIGEST_LENGTH, value
        ).otherwise(sha2(value, 256))
    else:
        value_fields["text"] = value.cast("string")
    fields = {"column_id": lit(column_id), "n": lit(count), **value_fields}
    return struct(*(column.alias(field) for field, column in fields.items()))
