-- The product dimension two hours before its last load, with the copies of each id numbered.
SELECT product_id, row_number() OVER (PARTITION BY product_id) AS rn
FROM stored_dim_product
WHERE loaded_at <= (SELECT max(loaded_at) FROM stored_dim_product) - INTERVAL 120 MINUTE
