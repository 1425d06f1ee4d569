-- The rows that each drop adds to each table when no refresh is disturbed.
WITH resolved AS (
    SELECT l.*, e.event_id, b.brand_id, u.user_sk, min(drop_no) OVER (
        PARTITION BY event_time, event_type, product_id, category_id, brand, price, user_id, user_session
    ) AS first_drop
    FROM landed_events l
    LEFT JOIN stored_dim_event e USING (event_type, event_time)
    LEFT JOIN stored_dim_brand b USING (brand)
    LEFT JOIN stored_dim_user u USING (user_id, user_session)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND brand IS NOT NULL
), inserted AS (
    SELECT resolved.*
    FROM resolved ANTI JOIN stored_fact_price USING (event_id, product_id, category_id, brand_id, user_sk, price)
    WHERE drop_no = first_drop OR product_id IS NULL OR category_id IS NULL OR price IS NULL
), added AS (
    SELECT drop_no, 'fact_price' AS table_name FROM inserted
    UNION ALL
    SELECT drop_no, 'dim_event'
    FROM (SELECT DISTINCT drop_no, event_type, event_time FROM landed_events)
    ANTI JOIN stored_dim_event USING (event_type, event_time)
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY event_type, event_time) OR event_type IS NULL OR event_time IS NULL
    UNION ALL
    SELECT drop_no, 'dim_product'
    FROM (SELECT DISTINCT drop_no, product_id FROM landed_events)
    ANTI JOIN stored_dim_product USING (product_id)
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY product_id) OR product_id IS NULL
    UNION ALL
    SELECT drop_no, 'dim_category'
    FROM (SELECT DISTINCT drop_no, category_id FROM landed_events)
    ANTI JOIN stored_dim_category USING (category_id)
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY category_id) OR category_id IS NULL
    UNION ALL
    SELECT drop_no, 'dim_brand'
    FROM (SELECT DISTINCT drop_no, brand FROM landed_events)
    ANTI JOIN stored_dim_brand USING (brand)
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY brand) OR brand IS NULL
    UNION ALL
    SELECT drop_no, 'dim_user'
    FROM (SELECT DISTINCT drop_no, user_id, user_session FROM landed_events)
    ANTI JOIN stored_dim_user USING (user_id, user_session)
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY user_id, user_session) OR user_id IS NULL OR user_session IS NULL
), stored (table_name, stored_rows) AS (
    SELECT 'dim_event', count(*) FROM stored_dim_event
    UNION ALL SELECT 'dim_product', count(*) FROM stored_dim_product
    UNION ALL SELECT 'dim_category', count(*) FROM stored_dim_category
    UNION ALL SELECT 'dim_brand', count(*) FROM stored_dim_brand
    UNION ALL SELECT 'dim_user', count(*) FROM stored_dim_user
    UNION ALL SELECT 'fact_price', count(*) FROM stored_fact_price
)
SELECT d.drop_no, s.table_name,
    (SELECT count(*) FROM added a WHERE a.table_name = s.table_name AND a.drop_no = d.drop_no) AS rows_added,
    (SELECT count(*) FROM added a WHERE a.table_name = s.table_name AND a.drop_no <= d.drop_no)
        + s.stored_rows AS rows_after
FROM (SELECT DISTINCT drop_no FROM landed_events) d, stored s
