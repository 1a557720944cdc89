WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM order_lines
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM items a
JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
