"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shopmill.sources.files import FileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths materialized by this process. Nothing else in the shared folder is ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_root(spark)}/shopmill/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back to truncate their lineage.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the planner
    accurate size statistics, so estimation errors do not compound across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if stack := _cleanup_stack.get():
        stack.callback(discard, materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def discard(stored: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(stored, None):
        FileSystem(stored.sparkSession, path).remove_folder(path)


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """Delete all data materialized in the block on exit. Write final outputs inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query.

    Otherwise, shuffle files from all materialized steps accumulate until the driver runs a GC.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
