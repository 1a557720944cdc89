"""The job registry, and a loader for the reference SQL that defines most jobs' expected output."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from shopmill.plans.accounts.duplicates import (
    duplicate_account_groups,
    linked_account_clusters,
)
from shopmill.plans.accounts.erasure import deleted_account_erasure
from shopmill.plans.accounts.history import account_history
from shopmill.plans.accounts.referrals import referral_roots
from shopmill.plans.accounts.snapshots import account_snapshots
from shopmill.plans.accounts.upsert import account_upsert
from shopmill.plans.catalogue.bought_together import products_bought_together
from shopmill.plans.catalogue.browse_rank import product_browse_rank
from shopmill.plans.catalogue.units import (
    category_tree_rollup,
    product_rolling_units,
    tag_units_by_channel,
)
from shopmill.plans.models.buyer_clusters import buyer_clusters
from shopmill.plans.models.demand import product_demand_forecast
from shopmill.plans.models.recommendations import product_recommendations
from shopmill.plans.models.returns import order_return_scores
from shopmill.plans.orders.buyer_movement import monthly_buyer_movement
from shopmill.plans.orders.daily_revenue import daily_revenue_refresh
from shopmill.plans.orders.lifetime_value import cohort_lifetime_value
from shopmill.plans.orders.segment_revenue import revenue_by_segment_at_order
from shopmill.plans.orders.totals import order_totals_build
from shopmill.plans.payments.reconciliation import payment_reconciliation
from shopmill.plans.payments.settlements import settlement_file_load
from shopmill.plans.quality.audit import data_quality_audit
from shopmill.plans.quality.profile import feed_column_profile
from shopmill.plans.traffic.anomalies import traffic_anomalies
from shopmill.plans.traffic.cleaning import activity_log_clean
from shopmill.plans.traffic.compaction import activity_log_compaction
from shopmill.plans.traffic.corrections import search_term_corrections
from shopmill.plans.traffic.devices import device_profiles
from shopmill.plans.traffic.estimates import (
    approx_active_devices,
    approx_frequent_searches,
    approx_latency_quantiles,
)
from shopmill.plans.traffic.funnel import daily_purchase_funnel
from shopmill.plans.traffic.lateness import arrival_lateness_profile
from shopmill.plans.traffic.purchases import (
    campaign_attribution,
    last_view_before_purchase,
    views_before_purchase,
)
from shopmill.plans.traffic.retention import weekly_cohort_retention
from shopmill.plans.traffic.search import search_conversion
from shopmill.plans.traffic.sessions import account_sessions
from shopmill.plans.traffic.volumes import sliding_event_counts
from shopmill.plans.wholesale.reports import (
    line_status_cube,
    orders_without_lines,
    revenue_by_region_nation_year,
    top_customers_per_nation,
)
from shopmill.streaming.abandoned_carts import stream_abandoned_carts
from shopmill.streaming.account_counts import stream_account_counts
from shopmill.streaming.category_activity import stream_category_activity
from shopmill.streaming.device_sessions import stream_device_sessions
from shopmill.streaming.event_dedup import stream_event_dedup
from shopmill.streaming.feed_health import stream_feed_health
from shopmill.streaming.hourly_counts import stream_hourly_counts

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        duplicate_account_groups,
        linked_account_clusters,
        deleted_account_erasure,
        account_history,
        referral_roots,
        account_upsert,
        products_bought_together,
        product_browse_rank,
        category_tree_rollup,
        product_rolling_units,
        tag_units_by_channel,
        buyer_clusters,
        product_demand_forecast,
        product_recommendations,
        order_return_scores,
        monthly_buyer_movement,
        daily_revenue_refresh,
        cohort_lifetime_value,
        revenue_by_segment_at_order,
        order_totals_build,
        payment_reconciliation,
        settlement_file_load,
        data_quality_audit,
        activity_log_clean,
        device_profiles,
        approx_active_devices,
        approx_frequent_searches,
        approx_latency_quantiles,
        daily_purchase_funnel,
        arrival_lateness_profile,
        campaign_attribution,
        last_view_before_purchase,
        views_before_purchase,
        weekly_cohort_retention,
        search_conversion,
        account_sessions,
        sliding_event_counts,
        account_snapshots,
        activity_log_compaction,
        feed_column_profile,
        traffic_anomalies,
        search_term_corrections,
        line_status_cube,
        orders_without_lines,
        revenue_by_region_nation_year,
        top_customers_per_nation,
        stream_abandoned_carts,
        stream_account_counts,
        stream_category_activity,
        stream_device_sessions,
        stream_event_dedup,
        stream_feed_health,
        stream_hourly_counts,
    )
}


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job, or None if it has none.

    Each query is stored next to its job's module. The queries favor obvious correctness over
    scalability, and the tests validate job output against them.
    """
    sql_path = Path(inspect.getfile(inspect.unwrap(job))).with_name(
        f"{job.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
