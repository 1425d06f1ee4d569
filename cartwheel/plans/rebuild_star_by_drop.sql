-- The facts of a star rebuilt drop by drop, without their generated ids.
WITH filled AS (
    SELECT * REPLACE (CASE WHEN drop_no = min(drop_no) OVER () THEN coalesce(brand, 'other') ELSE brand END AS brand)
    FROM landed_events
)
SELECT * FROM filled
WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
    AND brand IS NOT NULL
QUALIFY product_id IS NULL OR category_id IS NULL OR price IS NULL OR drop_no = min(drop_no) OVER (
    PARTITION BY event_time, event_type, product_id, category_id, brand, price, user_id, user_session
)
