WITH worth AS (
    SELECT order_id,
           sum(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0.00))) AS net
    FROM (SELECT DISTINCT * FROM order_lines)
    GROUP BY order_id
), converted AS (
    SELECT account_id, placed_ts,
           date_trunc('month', min(placed_ts) OVER (PARTITION BY account_id))::DATE AS cohort_month,
           round(coalesce(net, 0) * CASE WHEN currency = 'EUR' THEN 1 ELSE (
               SELECT eur_rate FROM fx_rates r
               WHERE r.currency = o.currency AND rate_date <= placed_ts::DATE
                 AND eur_rate IS NOT NULL
               ORDER BY rate_date DESC, rate_id DESC
               LIMIT 1
           ) END, 2) AS net_eur
    FROM shop_orders o
    LEFT JOIN worth USING (order_id)
    WHERE account_id IS NOT NULL AND placed_ts IS NOT NULL
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, placed_ts::DATE)::INTEGER AS months_later,
           count(DISTINCT account_id) AS n_buyers,
           count(*) - count(net_eur) AS n_unconverted,
           coalesce(sum(net_eur), 0)::DECIMAL(38, 2) AS revenue_eur
    FROM converted
    GROUP BY cohort_month, months_later
), sizes AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_size FROM converted GROUP BY ALL
)
SELECT *, sum(revenue_eur) OVER so_far AS total_eur,
       (sum(revenue_eur) OVER so_far)::DOUBLE / cohort_size AS eur_per_buyer
FROM months
JOIN sizes USING (cohort_month)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_later)
