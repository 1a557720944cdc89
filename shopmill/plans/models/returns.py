"""Predict the probability that an order is returned."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from shopmill.functions.timestamps import timestamp_literal
from shopmill.operators.skew import enrich
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path

TRAINING_CUTOFF = datetime(2024, 5, 1)
ORDER_FEATURES = ["channel", "is_guest", "has_lines", "log_lines", "top_discount"]
# Hashing categories into buckets bounds both the model size and each order's category array.
CATEGORY_HASH_BUCKETS = 2**14


@discarding_scratch()
def order_return_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a return classifier on historical orders and score every later order.

    A logistic regression is trained on the labelled orders placed before ``cutoff``, saved under
    ``models``, and reloaded for scoring. Writes the ``scores`` table and the ``evaluation`` table,
    which holds the model's path and its ROC AUC on the later orders.
    """
    output_dir = output_dir or new_scratch_path(spark, "order_return_scores")
    feeds = ("shop_orders", "order_lines", "products")
    orders = materialize(
        build_order_features(*(read_feed(spark, data_dir, name) for name in feeds))
    )
    is_before_cutoff = col("placed_ts") < timestamp_literal(cutoff)

    model_path = f"{output_dir}/models/{uuid.uuid4().hex}"
    train(orders.filter(is_before_cutoff & isnotnull("label"))).save(model_path)
    scores = score(PipelineModel.load(model_path), orders.filter(~is_before_cutoff))
    scores = publish(scores, f"{output_dir}/scores")
    publish(
        _compute_roc_auc(scores).withColumn("model", lit(model_path)),
        f"{output_dir}/evaluation",
    )
    return scores.select("order_id", "return_probability")


def build_order_features(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build each dated order's features from data available at order time, and add its ``label``."""
    lines = lines.select("line_id", "order_id", "product_id", "discount").distinct()
    category_bucket = pmod(xxhash64("category_id"), lit(CATEGORY_HASH_BUCKETS))
    basket_features = (
        enrich(
            lines,
            products.select("product_id", category_bucket.alias("slot")),
            ["product_id"],
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            F.max("discount").cast("double").alias("discount"),
            collect_set("slot").alias("categories"),
        )
    )
    return (
        orders.filter(isnotnull("placed_ts"))
        .join(basket_features, "order_id", "left")
        .select(
            "order_id",
            "placed_ts",
            "channel",
            isnull("account_id").alias("is_guest"),
            isnotnull("n_lines").alias("has_lines"),
            log1p("n_lines").alias("log_lines"),
            # Scale by 10 to match the other features, since all share one regularization penalty.
            (10 * col("discount")).alias("top_discount"),
            coalesce("categories", array()).alias("categories"),
            col("was_returned").cast("double").alias("label"),
        )
    )


def train(orders: DataFrame) -> PipelineModel:
    """Fit a model to the labelled output of :func:`build_order_features`.

    Falls back to a constant model if either class is missing.
    """
    n_orders, return_rate = orders.agg(count("*"), avg("label")).first()
    if return_rate in (None, 0, 1):
        constant_sql = (
            f"SELECT *, double({return_rate or 0}) AS return_probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])

    encoders = [
        FeatureHasher(
            inputCols=ORDER_FEATURES, outputCol="order_part", numFeatures=2**10
        ),
        HashingTF(
            inputCol="categories",
            outputCol="category_marks",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        Normalizer(inputCol="category_marks", outputCol="category_shares", p=1.0),
        VectorAssembler(
            inputCols=["order_part", "category_shares"], outputCol="features"
        ),
    ]
    # Drop VectorAssembler's per-feature metadata, or it is sent with every task of every iteration.
    encoded = PipelineModel(encoders).transform(orders).select("label", "features")
    training_data = materialize(encoded.withMetadata("features", {}))
    # A standard normal prior on each weight shrinks rare categories and weakens as the data grows.
    estimator = LogisticRegression(
        regParam=1 / n_orders, standardization=False, maxIter=50, tol=1e-4
    )
    return PipelineModel([*encoders, estimator.fit(training_data)])


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Score the output of :func:`build_order_features`.

    Returns ``order_id``, ``return_probability`` and ``label``.
    """
    scored = model.transform(orders)
    if "return_probability" not in scored.columns:
        scored = scored.withColumn(
            "return_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select("order_id", "return_probability", "label")


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Return the exact area under the ROC curve, which is null unless both classes are present."""
    labelled = scores.filter(isnotnull("label"))
    n_labelled, n_returned = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="return_probability", numBins=0
    )
    auc = evaluator.evaluate(labelled) if 0 < n_returned < n_labelled else None
    return scores.sparkSession.range(1, numPartitions=1).select(
        lit(n_labelled).cast("bigint").alias("n_labelled"),
        lit(n_returned).cast("bigint").alias("n_returned"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
