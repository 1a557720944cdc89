WITH buyers AS (
    SELECT DISTINCT account_id, date_trunc('month', placed_ts)::DATE AS order_month
    FROM shop_orders
    WHERE account_id IS NOT NULL AND placed_ts IS NOT NULL
), marked AS (
    SELECT order_month,
           order_month = min(order_month) OVER (PARTITION BY account_id) AS is_new,
           EXISTS (
               SELECT 1 FROM buyers earlier
               WHERE earlier.account_id = b.account_id
                 AND earlier.order_month = b.order_month - INTERVAL 1 MONTH
           ) AS is_retained
    FROM buyers b
), months AS (
    SELECT order_month, count(*) AS n_buyers, count(*) FILTER (is_new) AS n_new,
           count(*) FILTER (is_retained) AS n_retained,
           count(*) FILTER (NOT is_new AND NOT is_retained) AS n_returning
    FROM marked
    GROUP BY order_month
)
SELECT m.*, coalesce(earlier.n_buyers, 0) - m.n_retained AS n_lapsed
FROM months m
LEFT JOIN months earlier ON earlier.order_month = m.order_month - INTERVAL 1 MONTH
