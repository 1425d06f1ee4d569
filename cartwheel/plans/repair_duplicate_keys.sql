-- The facts with each id replaced by the smallest one of its natural key.
WITH e AS (SELECT event_id, min(event_id) OVER (PARTITION BY event_type, event_time) AS kept FROM stored_dim_event),
b AS (SELECT brand_id, min(brand_id) OVER (PARTITION BY brand) AS kept FROM stored_dim_brand),
u AS (SELECT user_sk, min(user_sk) OVER (PARTITION BY user_id, user_session) AS kept FROM stored_dim_user)
SELECT coalesce(e.kept, f.event_id) AS event_id, product_id, category_id, coalesce(b.kept, f.brand_id) AS brand_id,
    coalesce(u.kept, f.user_sk) AS user_sk, price, loaded_at,
    (e.kept <> f.event_id OR b.kept <> f.brand_id OR u.kept <> f.user_sk) IS TRUE AS repointed
FROM stored_fact_price f LEFT JOIN e USING (event_id) LEFT JOIN b USING (brand_id) LEFT JOIN u USING (user_sk)
