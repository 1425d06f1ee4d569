-- The placeholder rows that the dimensions gain: each id that facts use but its dimension lacks.
WITH missing (dimension, member_id) AS (
    SELECT 'event', event_id FROM stored_fact_price ANTI JOIN stored_dim_event USING (event_id)
    UNION
    SELECT 'product', product_id FROM stored_fact_price ANTI JOIN stored_dim_product USING (product_id)
    UNION
    SELECT 'category', category_id FROM stored_fact_price ANTI JOIN stored_dim_category USING (category_id)
    UNION
    SELECT 'brand', brand_id FROM stored_fact_price ANTI JOIN stored_dim_brand USING (brand_id)
    UNION
    SELECT 'user', user_sk FROM stored_fact_price ANTI JOIN stored_dim_user USING (user_sk)
)
SELECT * FROM missing WHERE member_id IS NOT NULL
