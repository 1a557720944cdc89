WITH split AS (
    SELECT row_id, list_transform(string_split(raw_line, '|'), lambda field: trim(field, ' ')) AS f
    FROM settlement_lines
), kept AS (
    SELECT f[2] AS payment_ref, try_cast(f[4] AS DECIMAL(14, 2)) AS amount
    FROM split
    WHERE len(f) = 5 AND f[1] <> '' AND f[2] <> ''
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(f[3] AS DATE) >= DATE '1900-01-01'
      AND regexp_full_match(f[4], '-?[0-9]{1,12}\.[0-9]{2}')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY f[1])
), settled AS (
    SELECT payment_ref, sum(amount)::DECIMAL(38, 2) AS paid FROM kept GROUP BY payment_ref
), ordered AS (
    SELECT payment_ref,
           round(coalesce(sum(
               quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0.00))
           ), 0), 2)::DECIMAL(38, 2) AS due
    FROM shop_orders
    LEFT JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
    WHERE payment_ref IS NOT NULL
    GROUP BY payment_ref
)
SELECT payment_ref, due, paid,
       CASE WHEN due IS NULL THEN 'no_order'
            WHEN paid IS NULL THEN 'unpaid'
            WHEN paid = due THEN 'matched'
            WHEN paid < due THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM ordered
FULL JOIN settled USING (payment_ref)
