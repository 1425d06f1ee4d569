-- The facts that one refresh inserts. Generated ids are shown as null.
WITH one_load AS (
    SELECT * REPLACE (0 AS drop_no) FROM landed_events
), resolved AS (
    SELECT l.*, e.event_id, b.brand_id, u.user_sk, min(drop_no) OVER (
        PARTITION BY event_time, event_type, product_id, category_id, brand, price, user_id, user_session
    ) AS first_drop
    FROM one_load l
    LEFT JOIN stored_dim_event e USING (event_type, event_time)
    LEFT JOIN stored_dim_brand b USING (brand)
    LEFT JOIN stored_dim_user u USING (user_id, user_session)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
        AND brand IS NOT NULL
), inserted AS (
    SELECT resolved.*
    FROM resolved ANTI JOIN stored_fact_price USING (event_id, product_id, category_id, brand_id, user_sk, price)
    WHERE drop_no = first_drop OR product_id IS NULL OR category_id IS NULL OR price IS NULL
)
SELECT * EXCLUDE (drop_no, first_drop) FROM inserted
