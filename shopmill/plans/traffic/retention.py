"""Account retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from shopmill.functions.timestamps import week_start
from shopmill.plans.traffic.events import read_events


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for cohorts of accounts grouped by their first active week.

    Both window functions see at most one row per calendar week in each partition, so high-volume
    accounts and large cohorts do not cause skew.
    """
    active_weeks = (
        read_events(spark, data_dir, "account_id", "event_ts")
        .select("account_id", week_start("event_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("account_id")))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum count equals the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )
