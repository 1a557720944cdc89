WITH priced AS (
    SELECT l_orderkey,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(15, 2)) AS price,
           try_cast(l_discount::VARCHAR AS DECIMAL(15, 2)) AS discount
    FROM lineitem
)
SELECT r_name, n_name, year(o_orderdate)::INTEGER AS order_year,
       sum(price::DECIMAL(20, 2) * (1 - discount))::DECIMAL(38, 4) AS revenue,
       count(*) AS n_lines
FROM priced
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE price IS NOT NULL AND discount IS NOT NULL
GROUP BY ALL
