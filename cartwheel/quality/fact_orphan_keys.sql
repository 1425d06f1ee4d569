-- The ids that facts use but their dimension lacks.
WITH orphans (column_name, missing_id, loaded_at) AS (
    SELECT 'event_id', event_id, loaded_at FROM stored_fact_price ANTI JOIN stored_dim_event USING (event_id)
    UNION ALL
    SELECT 'product_id', product_id, loaded_at FROM stored_fact_price ANTI JOIN stored_dim_product USING (product_id)
    UNION ALL
    SELECT 'category_id', category_id, loaded_at FROM stored_fact_price ANTI JOIN stored_dim_category USING (category_id)
    UNION ALL
    SELECT 'brand_id', brand_id, loaded_at FROM stored_fact_price ANTI JOIN stored_dim_brand USING (brand_id)
    UNION ALL
    SELECT 'user_sk', user_sk, loaded_at FROM stored_fact_price ANTI JOIN stored_dim_user USING (user_sk)
)
SELECT column_name, missing_id, count(*) AS facts, min(loaded_at) AS first_loaded_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
