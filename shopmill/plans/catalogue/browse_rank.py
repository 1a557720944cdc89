"""Product ranking based on browsing transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shopmill.operators.pagerank import pagerank
from shopmill.operators.timeline import Timeline
from shopmill.plans.traffic.events import SESSION_GAP, filter_by_type, read_events


def product_browse_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank over the graph of transitions between product views.

    A transition is two consecutive views of different products by one device within a session.
    Products that appear in no transition get no score.
    """
    events = read_events(spark, data_dir, "device_id", "product_id", "event_ts")
    views = filter_by_type(events, "view").select(
        "device_id", "event_ts", "event_id", "product_id"
    )
    transitions = (
        Timeline(views, ["device_id"], ["event_ts", "event_id"])
        .previous(views, "previous", ["product_id"])
        .filter(col("previous.product_id") != col("product_id"))
        .filter(col("previous.event_ts") >= col("event_ts") - SESSION_GAP)
        .groupBy(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    return pagerank(transitions, iterations).withColumnRenamed("node", "product_id")
