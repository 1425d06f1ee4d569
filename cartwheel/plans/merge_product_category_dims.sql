-- The product and category dimensions after merging drop by drop.
SELECT 'product' AS dimension, product_id AS member_id, NULL::INT AS added_in_drop FROM stored_dim_product
UNION ALL
SELECT 'category', category_id, NULL FROM stored_dim_category
UNION ALL
SELECT 'product', product_id, drop_no
FROM (SELECT DISTINCT drop_no, product_id FROM landed_events)
ANTI JOIN stored_dim_product USING (product_id)
QUALIFY drop_no = min(drop_no) OVER (PARTITION BY product_id) OR product_id IS NULL
UNION ALL
SELECT 'category', category_id, drop_no
FROM (SELECT DISTINCT drop_no, category_id FROM landed_events)
ANTI JOIN stored_dim_category USING (category_id)
QUALIFY drop_no = min(drop_no) OVER (PARTITION BY category_id) OR category_id IS NULL
