"""Daily shopping activity per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from shopmill.functions.timestamps import truncate_to_month
from shopmill.operators.ledger import Ledger
from shopmill.operators.merge import apply_new_log_rows
from shopmill.plans.traffic.events import filter_by_type, clean_events
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table

INPUT_COLUMNS = ("event_id", "received_ts", "event_ts", "event_type", "product_id")
COUNTED_TYPES = {"n_views": "view", "n_carts": "cart", "n_purchases": "purchase"}


class CategoryActivity:
    """Maintain the ``category_activity`` table by joining events to a static product catalogue."""

    def __init__(
        self, products: DataFrame, categories: DataFrame, output_dir: str
    ) -> None:
        spark = products.sparkSession
        self.products = products.select(
            "product_id", col("category_id").alias("listed_under")
        )
        self.categories = categories.select("category_id", "category_name")
        self.seen = Ledger(spark, f"{output_dir}/seen_events", "event_id")
        self.activity = Table(
            spark, f"{output_dir}/category_activity", partition_by="event_month"
        )

    def apply(self, batch_df: DataFrame) -> None:
        events = filter_by_type(
            clean_events(batch_df, "event_ts"), *COUNTED_TYPES.values()
        )
        self.seen.admit(
            events.withColumn("event_date", to_date("event_ts")).drop("event_ts")
        )
        apply_new_log_rows(
            self.activity, self.seen, self._deltas, "n_events", list(COUNTED_TYPES)
        )
        self.seen.compact()

    def result(self) -> DataFrame:
        columns = ["event_date", "category_id", "category_name", *COUNTED_TYPES]
        return self.activity.read().select(columns)

    def _deltas(self, events: DataFrame) -> DataFrame:
        """Count events per date and category, pre-aggregating before each join to avoid skew."""
        count_exprs = [count("*").alias("n_events")] + [
            count_if(col("event_type") == event_type).alias(column)
            for column, event_type in COUNTED_TYPES.items()
        ]
        sum_exprs = [
            F.sum(column).alias(column) for column in ("n_events", *COUNTED_TYPES)
        ]
        return (
            events.groupBy("event_date", "product_id")
            .agg(*count_exprs)
            .join(self.products, "product_id", "left")
            .groupBy("event_date", "listed_under")
            .agg(*sum_exprs)
            .join(self.categories, col("listed_under") == col("category_id"), "left")
            .groupBy("event_date", "category_id", "category_name")
            .agg(*sum_exprs)
            .withColumn("event_month", truncate_to_month("event_date"))
        )


def stream_category_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update daily view, cart and purchase counts per category from the event stream.

    Events with a null or unknown product or category are grouped into one null category per date.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_category_activity")
    products = read_feed(spark, data_dir, "products")
    job = CategoryActivity(
        products, read_feed(spark, data_dir, "categories"), output_dir
    )
    stream = FeedStream(
        spark, data_dir, "activity_log", output_dir, n_batches, INPUT_COLUMNS
    )
    stream.consume(job.apply)
    return job.result()
