-- Sizes and surplus rows of the star as it was two hours before its last load.
WITH loads (table_name, loaded_at) AS (
    SELECT 'stored_dim_event', loaded_at FROM stored_dim_event
    UNION ALL SELECT 'stored_dim_product', loaded_at FROM stored_dim_product
    UNION ALL SELECT 'stored_dim_category', loaded_at FROM stored_dim_category
    UNION ALL SELECT 'stored_dim_brand', loaded_at FROM stored_dim_brand
    UNION ALL SELECT 'stored_dim_user', loaded_at FROM stored_dim_user
    UNION ALL SELECT 'stored_fact_price', loaded_at FROM stored_fact_price
), cut AS (
    SELECT max(loaded_at) - INTERVAL 120 MINUTE FROM loads
), grains (table_name, distinct_keys) AS (
    SELECT 'stored_dim_event', count(DISTINCT row(event_type, event_time))
    FROM stored_dim_event WHERE loaded_at <= (FROM cut)
    UNION ALL
    SELECT 'stored_dim_product', count(DISTINCT row(product_id))
    FROM stored_dim_product WHERE loaded_at <= (FROM cut)
    UNION ALL
    SELECT 'stored_dim_category', count(DISTINCT row(category_id))
    FROM stored_dim_category WHERE loaded_at <= (FROM cut)
    UNION ALL
    SELECT 'stored_dim_brand', count(DISTINCT row(brand))
    FROM stored_dim_brand WHERE loaded_at <= (FROM cut)
    UNION ALL
    SELECT 'stored_dim_user', count(DISTINCT row(user_id, user_session))
    FROM stored_dim_user WHERE loaded_at <= (FROM cut)
    UNION ALL
    SELECT 'stored_fact_price', count(DISTINCT row(event_id, product_id, category_id, brand_id, user_sk, price))
    FROM stored_fact_price WHERE loaded_at <= (FROM cut)
)
SELECT table_name,
    count(loaded_at) AS rows_before,
    count(*) FILTER (loaded_at <= (FROM cut)) AS rows_after,
    max(loaded_at) FILTER (loaded_at <= (FROM cut)) AS last_loaded_at,
    count(*) FILTER (loaded_at <= (FROM cut)) - distinct_keys AS surplus_rows
FROM grains LEFT JOIN loads USING (table_name)
GROUP BY table_name, distinct_keys
