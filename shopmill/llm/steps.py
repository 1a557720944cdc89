"""Helpers for checkpointing operator steps to shared storage and cleaning up their shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id

from shopmill.sources.scratch import materialize, materialize_with_metrics

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and return them read back."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return aggregate metrics collected during the write."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize_with_metrics(df, **metric_exprs)


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint`, but also return the row count."""
    result, metrics = checkpoint_with_metrics(df, n_rows=count("*"))
    return result, metrics["n_rows"]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint a Parquet table if scanning it would leave most cores idle.

    Row groups cannot be split across tasks, so having too few limits the parallelism of every scan.
    A table that already has enough input splits is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id()).distinct()
    if 2 * len(df.inputFiles()) >= n_cores or 2 * partition_ids.count() >= n_cores:
        return df
    return checkpoint(df.repartition(n_cores))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Intermediate arrays are many times larger than the input text, so Spark's default is too high.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when their query ends instead of waiting for JVM garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
