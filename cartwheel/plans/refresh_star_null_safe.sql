-- The facts that a null-safe refresh inserts. Generated ids are shown as null.
WITH resolved AS (
    SELECT l.*,
        (SELECT min(event_id) FROM stored_dim_event e
            WHERE e.event_type IS NOT DISTINCT FROM l.event_type
                AND e.event_time IS NOT DISTINCT FROM l.event_time) AS event_id,
        (SELECT min(brand_id) FROM stored_dim_brand b WHERE b.brand = l.brand) AS brand_id,
        (SELECT min(user_sk) FROM stored_dim_user u
            WHERE u.user_id IS NOT DISTINCT FROM l.user_id
                AND u.user_session IS NOT DISTINCT FROM l.user_session) AS user_sk
    FROM (SELECT * EXCLUDE (drop_no) REPLACE (coalesce(brand, 'other') AS brand) FROM landed_events) l
)
SELECT * FROM resolved r
WHERE NOT EXISTS (
    FROM stored_fact_price f
    WHERE [f.event_id, f.product_id, f.category_id, f.brand_id, f.user_sk]
            IS NOT DISTINCT FROM [r.event_id, r.product_id, r.category_id, r.brand_id, r.user_sk]
        AND f.price IS NOT DISTINCT FROM r.price
)
