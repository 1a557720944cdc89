"""SparkSession helpers. The jobs can also run in any caller-provided session."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.app.name": "shopmill",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterations and micro-batches reuse the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A separate class loader per stream would force that code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plans are rendered after every AQE update, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

# Without its native library, Hadoop spawns a process for every local file it creates.
LINUX_JVM_OPTIONS = (
    "-XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)
# Pre-size the heap and metaspace to avoid full GCs as they grow.
LOCAL_JVM_OPTIONS = (
    "-XX:InitialRAMPercentage=15",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(LINUX_JVM_OPTIONS if sys.platform == "linux" else ()),
)

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
    "spark.ui.showConsoleProgress": "false",
    # Let small shuffles use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Avoid writing a checksum file for each output file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    # Listing hundreds of local folders is faster than scheduling a Spark listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def create_cluster_session() -> SparkSession:
    """Return a session that takes its master and resource settings from ``spark-submit``."""
    return SparkSession.builder.config(map=COMMON_SETTINGS).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    core_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    conf = {**COMMON_SETTINGS, **LOCAL_SETTINGS, **core_conf, **(settings or {})}
    return SparkSession.builder.config(map=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with the given config overrides, sharing its SparkContext."""
    # `newSession` would lose any config set since the SparkContext started.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``128m`` in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))
