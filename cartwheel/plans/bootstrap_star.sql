-- The facts of a new star, without their generated ids.
SELECT event_time, event_type, product_id, category_id, coalesce(brand, 'other') AS brand, price, user_id, user_session
FROM landed_events
WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
