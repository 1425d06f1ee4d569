-- Sessions with carted products that were neither removed nor bought within a day.
WITH steps AS (
    SELECT * FROM landed_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), carts AS (
    SELECT * FROM steps
    WHERE event_type = 'cart' AND user_session IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, user_session, product_id ORDER BY event_time DESC, price DESC NULLS LAST
    )
)
SELECT user_id, user_session, count(*) AS products, coalesce(sum(price), 0) AS cart_value,
    max(event_time) AS last_cart_at
FROM carts c
WHERE NOT EXISTS (
    FROM steps s
    WHERE s.user_id = c.user_id AND s.product_id = c.product_id AND s.event_time >= c.event_time AND (
        (s.event_type = 'remove_from_cart' AND s.user_session = c.user_session)
        OR (s.event_type = 'purchase' AND s.event_time <= c.event_time + INTERVAL 24 HOUR)
    )
)
GROUP BY user_id, user_session
