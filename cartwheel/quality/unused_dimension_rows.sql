-- Per dimension and load, the rows that were inserted and those that no fact points to.
WITH members (dimension, loaded_at, is_used) AS (
    SELECT 'event', loaded_at, event_id IN (SELECT event_id FROM stored_fact_price) FROM stored_dim_event
    UNION ALL
    SELECT 'product', loaded_at, product_id IN (SELECT product_id FROM stored_fact_price) FROM stored_dim_product
    UNION ALL
    SELECT 'category', loaded_at, category_id IN (SELECT category_id FROM stored_fact_price) FROM stored_dim_category
    UNION ALL
    SELECT 'brand', loaded_at, brand_id IN (SELECT brand_id FROM stored_fact_price) FROM stored_dim_brand
    UNION ALL
    SELECT 'user', loaded_at, user_sk IN (SELECT user_sk FROM stored_fact_price) FROM stored_dim_user
)
SELECT dimension, loaded_at, count(*) AS row_count, count(*) FILTER (is_used IS NOT TRUE) AS unused_rows
FROM members
GROUP BY dimension, loaded_at
