-- Products whose latest cart is later than every removal and purchase by that user.
SELECT user_id, product_id, max(event_time) FILTER (event_type = 'cart') AS carted_at,
    first(price ORDER BY event_time DESC, price DESC NULLS LAST) FILTER (event_type = 'cart') AS price
FROM landed_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, product_id
HAVING carted_at > coalesce(max(event_time) FILTER (event_type IN ('remove_from_cart', 'purchase')), '-infinity')
