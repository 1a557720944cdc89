"""Weekly product demand forecasting for inventory planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    desc,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    to_date,
    when,
)

from shopmill.plans.catalogue.units import daily_units
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path

# Candidate decay factors: a week's weight relative to the next. A decay of 0 repeats the last week.
DECAYS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
HELD_OUT_WEEKS = 4


@discarding_scratch()
def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast unit sales in the seven days after ``as_of`` for each product with sales history.

    ``as_of`` defaults to the latest order arrival date, since order dates can be wrong. Sales dated
    after it, or before the first arrival, are written to the ``ignored_sales`` table.

    The forecast is an exponentially weighted mean of past weeks, including weeks with no sales. The
    decay factor is selected by backtesting on each of the last four weeks. Writes and returns the
    ``forecast`` table. The ``evaluation`` table holds the RMSE of each decay factor and of two
    baselines: repeating the last week and forecasting zero.
    """
    output_dir = output_dir or new_scratch_path(spark, "product_demand_forecast")
    arrival_date = to_date("received_ts")
    orders = read_feed(spark, data_dir, "shop_orders")
    first_arrival, last_arrival = orders.agg(
        F.min(arrival_date), F.max(arrival_date)
    ).first()
    as_of = as_of or last_arrival or date.today()
    n_days = (as_of - (first_arrival or as_of)).days + 1

    daily_sales = materialize(daily_units(spark, data_dir))
    days_ago = datediff(lit(as_of), "sale_date")
    is_history = days_ago.between(0, n_days - 1)
    publish(daily_sales.filter(~is_history), f"{output_dir}/ignored_sales")
    history = daily_sales.filter(is_history).withColumn(
        "weeks_ago", floor(days_ago / 7)
    )
    by_product = history.groupBy("product_id")

    evaluation = publish(
        _compute_holdout_errors(by_product, n_days), f"{output_dir}/evaluation"
    )
    best_trial = evaluation.orderBy(F.round("error", 9), desc("decay")).first()
    forecast = by_product.agg(
        date_add(lit(as_of), 1).alias("week_start"),
        _weekly_units(weeks_ago=0).alias("units_last_week"),
        _weekly_mean(best_trial.decay if best_trial else 0.0, n_days).alias(
            "forecast_units"
        ),
    )
    return publish(forecast, f"{output_dir}/forecast")


def _compute_holdout_errors(by_product: GroupedData, n_days: int) -> DataFrame:
    """Return the holdout RMSE of each decay factor and of the two baseline forecasts."""
    weeks = range(max(1, min(HELD_OUT_WEEKS, n_days // 7 - 1)))

    def compute_mse(decay: float | None) -> Column:
        forecasts = (
            0 if decay is None else _weekly_mean(decay, n_days, w + 1) for w in weeks
        )
        return sum(
            (_weekly_units(w) - units) ** 2 for w, units in zip(weeks, forecasts)
        ) / len(weeks)

    trials = [
        struct(lit(d).alias("decay"), compute_mse(d).alias("error")) for d in DECAYS
    ]
    baselines = {"last_week_error": compute_mse(0.0), "zero_error": compute_mse(None)}
    return (
        by_product.agg(
            array(trials).alias("trials"), *(e.alias(k) for k, e in baselines.items())
        )
        .select(inline("trials"), *baselines)
        .groupBy("decay")
        .agg(*(sqrt(avg(name)).alias(name) for name in ("error", *baselines)))
    )


def _weekly_units(weeks_ago: int) -> Column:
    """Return an aggregate expression for the units sold in the given week."""
    return F.sum(when(col("weeks_ago") == weeks_ago, col("quantity")).otherwise(0))


def _weekly_mean(decay: float, n_days: int, holdout_weeks: int = 0) -> Column:
    """Aggregate ``n_days`` of sales into a weighted weekly mean. The oldest week may be partial."""
    remaining_days = range(n_days - 7 * holdout_weeks, 0, -7)
    total_weight = sum(
        decay**age * min(days, 7) / 7 for age, days in enumerate(remaining_days)
    )
    age = col("weeks_ago") - holdout_weeks
    weighted_units = when(age >= 0, col("quantity") * F.pow(decay, age)).otherwise(0.0)
    return F.sum(weighted_units) / (total_weight or 1.0)
