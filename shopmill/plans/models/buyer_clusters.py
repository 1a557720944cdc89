"""Buyer segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
    unix_date,
)

from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import (
    discarding_scratch,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

FEATURE_COLUMNS = ("n_orders", "recency_days", "span_days")
MAX_FIT_ATTEMPTS = 20


@discarding_scratch()
def buyer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster buyers by order count, recency and the time between their first and last orders.

    Each feature is transformed with ``ln(1 + x)`` and standardised over all buyers. Recency is
    measured from the latest order of any account. Writes and returns the table ``buyers``, and
    writes the table ``clusters``, with each cluster's size and centroid.
    """
    output_dir = output_dir or new_scratch_path(spark, "buyer_clusters")
    buyers = _build_buyer_features(read_feed(spark, data_dir, "shop_orders"))
    scaled_features = _standardise_log_features(buyers)
    feature_vector = array_to_vector(array(*scaled_features.values()))

    # Features are small integers, so there are far fewer distinct points than accounts.
    points = materialize(
        buyers.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("n_accounts"))
    )
    model = _fit_kmeans(
        points.withColumn("features", feature_vector), min(k, points.count())
    )

    def assign_clusters(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("cluster_number", lit(0))
        return model.transform(df.withColumn("features", feature_vector)).drop(
            "features"
        )

    cluster_size = F.sum("n_accounts")
    means = [
        (F.sum(scaled_value * col("n_accounts")) / cluster_size).alias(
            f"mean_scaled_{feature}"
        )
        for feature, scaled_value in scaled_features.items()
    ]
    clusters = (
        assign_clusters(points)
        .groupBy("cluster_number")
        .agg(cluster_size.alias("n_accounts"), *means)
    )
    publish(clusters, f"{output_dir}/clusters")
    return publish(assign_clusters(buyers), f"{output_dir}/buyers")


def _build_buyer_features(orders: DataFrame) -> DataFrame:
    order_date = to_date("placed_ts")
    buyers, metrics = materialize_with_metrics(
        orders.filter(isnotnull("account_id") & isnotnull("placed_ts"))
        .groupBy("account_id")
        .agg(
            count("*").alias("n_orders"),
            F.min(order_date).alias("first"),
            F.max(order_date).alias("last"),
        ),
        latest=F.max(unix_date("last")),
    )
    return buyers.select(
        "account_id",
        "n_orders",
        (lit(metrics["latest"]) - unix_date("last")).alias("recency_days"),
        datediff("last", "first").alias("span_days"),
    )


def _standardise_log_features(buyers: DataFrame) -> dict[str, Column]:
    """Return each log feature scaled to mean 0 and variance 1 over the buyers, or 0 if constant."""
    stats = [
        struct(
            avg(log1p(feature)),
            stddev_pop(log1p(feature)),
            F.min(feature) < F.max(feature),
        )
        for feature in FEATURE_COLUMNS
    ]
    return {
        feature: (log1p(feature) - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            FEATURE_COLUMNS, buyers.agg(*stats).first()
        )
    }


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel | None:
    """Fit weighted k-means, retrying with a new seed in the rare case of an empty cluster."""
    if k < 2:
        return None
    kmeans = KMeans(k=k, weightCol="n_accounts", predictionCol="cluster_number")
    kmeans.setParams(maxIter=100, tol=1e-3)
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setParams(seed=attempt, initSteps=2 + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_FIT_ATTEMPTS} starts."
    )
