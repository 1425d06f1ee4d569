-- The natural keys that are stored more than once.
WITH members AS (
    SELECT 'event' AS dimension, *, event_type IS NULL OR event_time IS NULL AS has_null FROM stored_dim_event
    UNION ALL BY NAME
    SELECT 'product' AS dimension, *, product_id IS NULL AS has_null FROM stored_dim_product
    UNION ALL BY NAME
    SELECT 'category' AS dimension, *, category_id IS NULL AS has_null FROM stored_dim_category
    UNION ALL BY NAME
    SELECT 'brand' AS dimension, *, brand IS NULL AS has_null FROM stored_dim_brand
    UNION ALL BY NAME
    SELECT 'user' AS dimension, *, user_id IS NULL OR user_session IS NULL AS has_null FROM stored_dim_user
)
SELECT dimension, event_type, event_time, product_id, category_id, brand, user_id, user_session,
    count(*) AS copies, has_null, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM members
GROUP BY ALL
HAVING count(*) > 1
