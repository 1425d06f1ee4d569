-- Carts paired with the purchases that follow within an hour.
SELECT DISTINCT user_id, product_id, c.event_time AS carted_at, p.event_time AS purchased_at,
    (epoch_us(p.event_time) - epoch_us(c.event_time)) // 1000000 AS wait_seconds
FROM landed_events c JOIN landed_events p USING (user_id, product_id)
WHERE c.event_type = 'cart' AND p.event_type = 'purchase'
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 60 MINUTE
