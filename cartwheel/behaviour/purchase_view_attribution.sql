-- Each purchase with the latest view of its product in the 168 hours before.
WITH purchases AS (
    SELECT DISTINCT user_id, product_id, event_time AS purchased_at
    FROM landed_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.user_id, p.product_id, purchased_at, max(v.event_time) AS viewed_at,
    first(v.user_session ORDER BY v.event_time DESC, v.user_session NULLS LAST) AS view_session,
    count(DISTINCT v.event_time) AS views
FROM purchases p LEFT JOIN (SELECT * FROM landed_events WHERE event_type = 'view') v
    ON v.user_id = p.user_id AND v.product_id = p.product_id
        AND v.event_time BETWEEN purchased_at - INTERVAL 168 HOUR AND purchased_at
GROUP BY ALL
