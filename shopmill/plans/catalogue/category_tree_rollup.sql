WITH RECURSIVE families (head_id, category_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT head_id, child.category_id
    FROM families
    JOIN categories child ON child.parent_id = families.category_id
)
SELECT head_id AS category_id,
       count(DISTINCT families.category_id) AS n_categories,
       count(DISTINCT products.product_id) AS n_products,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM families
LEFT JOIN products USING (category_id)
LEFT JOIN (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) USING (product_id)
GROUP BY head_id
