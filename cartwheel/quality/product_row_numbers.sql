-- The product dimension with the copies of each id numbered.
SELECT product_id, row_number() OVER (PARTITION BY product_id) AS rn FROM stored_dim_product
