"""Next-purchase product recommendations for each account.

The model is a set of association rules ("buyers of A also buy B") learnt from consecutive products
in each account's purchase history. Training is linear in the number of purchases, and no account is
ever scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from shopmill.functions.timestamps import timestamp_literal
from shopmill.operators.ranking import top_k
from shopmill.operators.skew import enrich
from shopmill.operators.stacking import union_by_name
from shopmill.operators.suggestions import top_k_suggestions
from shopmill.operators.timeline import Timeline
from shopmill.plans.orders.lines import join_sales_to_orders
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import (
    discarding_scratch,
    discarding_shuffles,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from shopmill.threads import run_concurrently

HISTORY_CUTOFF = datetime(2024, 5, 1)
ACCOUNT_PRODUCT_KEY = ["account_id", "product_id"]
# Added to every rule's denominator so that a single co-occurrence does not get full confidence.
SMOOTHING_PRIOR_COUNT = 5


@discarding_scratch()
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
    n_slots: int = 10,
) -> DataFrame:
    """Train on purchase history and recommend ``n_slots`` products each account has not bought.

    Products are ranked by the summed confidence of the rules that suggest them, and best sellers
    fill the remaining slots. Training uses only purchases before ``cutoff``. Writes and returns the
    ``recommendations`` table. Also writes the ``evaluation`` table, which counts the accounts with
    a later purchase predicted by the model and by a best-seller baseline.
    """
    output_dir = output_dir or new_scratch_path(spark, "product_recommendations")
    orders = read_feed(spark, data_dir, "shop_orders").select(
        "order_id", "account_id", "placed_ts"
    )
    is_history = col("placed_ts") < timestamp_literal(cutoff)
    with discarding_shuffles(spark):
        purchases = join_sales_to_orders(
            read_feed(spark, data_dir, "order_lines"), orders.dropna()
        )
        purchases = materialize(
            purchases.select(*ACCOUNT_PRODUCT_KEY, "placed_ts", "line_id")
        )

        owned_products = materialize(
            purchases.filter(is_history).select(ACCOUNT_PRODUCT_KEY).distinct()
        )
        rules, best_sellers = run_concurrently(
            spark,
            lambda: materialize(learn_association_rules(purchases.filter(is_history))),
            lambda: materialize(_get_unpurchased_best_sellers(owned_products, n_slots)),
        )
        recommendations = _recommend(owned_products, rules, best_sellers, n_slots)
        recommendations = publish(recommendations, f"{output_dir}/recommendations")

        predictions = {"model_hits": recommendations, "popularity_hits": best_sellers}
        publish(
            _count_hits(owned_products, purchases.filter(~is_history), predictions),
            f"{output_dir}/evaluation",
        )
    return recommendations


def learn_association_rules(purchases: DataFrame) -> DataFrame:
    """Return each rule's antecedent (``product_id``), consequent (``suggests``) and ``score``."""
    product_pairs = array(
        struct("product_id", col("previous.product_id").alias("suggests")),
        struct("previous.product_id", col("product_id").alias("suggests")),
    )
    pair_counts = materialize(
        Timeline(purchases, ["account_id"], ["placed_ts", "line_id"])
        .previous(purchases, "previous", ["product_id"])
        .filter(col("previous.product_id") != col("product_id"))
        .select(inline(product_pairs))
        .groupBy("product_id", "suggests")
        .agg(count("*").alias("n"))
    )
    totals = pair_counts.groupBy("product_id").agg(F.sum("n").alias("total"))
    # Integer scores sum to the same value in any order, which keeps rankings deterministic.
    score = ceil(col("n") / (col("total") + SMOOTHING_PRIOR_COUNT) * 1e9).alias("score")
    return enrich(pair_counts, totals, ["product_id"]).select(
        "product_id", "suggests", score
    )


def _get_unpurchased_best_sellers(owned_products: DataFrame, n_slots: int) -> DataFrame:
    """Return each account's top unpurchased products, ranked by number of buyers.

    For an account that owns ``n`` products, only the top ``n + n_slots`` need to be considered.
    """
    ranking = materialize(
        owned_products.groupBy("product_id").agg((-count("*")).alias("minus_buyers"))
    )
    by_popularity = Timeline(ranking, keys=[], order=["minus_buyers", "product_id"])
    ranking = by_popularity.before(ranking, "place", F.sum, lit(1))
    ranking, metrics = materialize_with_metrics(
        ranking.select("product_id", coalesce("place", lit(0)).alias("place")),
        n=count("*"),
    )
    n_candidates = least(count("*") + n_slots, lit(metrics["n"]))
    candidate_ranks = (
        owned_products.groupBy("account_id")
        .agg(n_candidates.alias("depth"))
        .select(
            "account_id", explode(sequence(lit(0), col("depth") - 1)).alias("place")
        )
    )
    candidates = enrich(candidate_ranks, ranking, ["place"]).join(
        owned_products, ACCOUNT_PRODUCT_KEY, "left_anti"
    )
    return top_k(candidates, ["account_id"], ["place"], n_slots, "slot").select(
        *ACCOUNT_PRODUCT_KEY, "place"
    )


def _recommend(
    owned_products: DataFrame, rules: DataFrame, best_sellers: DataFrame, n_slots: int
) -> DataFrame:
    recommendations = top_k_suggestions(
        owned_products.toDF("owner", "item"),
        rules.toDF("item", "suggests", "score"),
        best_sellers.toDF("owner", "item", "place"),
        n_slots,
    )
    return recommendations.toDF("account_id", "slot", "product_id")


def _count_hits(
    owned_products: DataFrame, holdout: DataFrame, predictions: dict[str, DataFrame]
) -> DataFrame:
    """Count known accounts that later bought a new product, and those with a hit per recommender."""
    dfs_by_flag = {"is_owned": owned_products, "is_later": holdout, **predictions}
    flagged = union_by_name(
        *(
            df.select(*ACCOUNT_PRODUCT_KEY, lit(True).alias(name))
            for name, df in dfs_by_flag.items()
        )
    )
    is_new = col("is_later") & ~col("is_owned")
    conditions = {
        "n_test_accounts": is_new,
        **{name: is_new & col(name) for name in predictions},
    }
    return (
        flagged.groupBy(ACCOUNT_PRODUCT_KEY)
        .agg(*((count(name) > 0).alias(name) for name in dfs_by_flag))
        .groupBy("account_id")
        .agg(
            bool_or("is_owned").alias("has_history"),
            *(bool_or(condition).alias(name) for name, condition in conditions.items()),
        )
        .filter("has_history")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
