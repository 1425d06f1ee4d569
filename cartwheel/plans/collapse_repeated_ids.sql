-- The product and category dimensions with each id once, as first loaded.
SELECT 'product' AS dimension, product_id AS member_id, loaded_at
FROM stored_dim_product
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at) = 1
UNION ALL
SELECT 'category', category_id, loaded_at
FROM stored_dim_category
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY loaded_at) = 1
