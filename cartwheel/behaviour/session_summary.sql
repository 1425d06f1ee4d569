-- Span, activity, revenue and entry product of every session.
SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
    first(product_id ORDER BY event_time, product_id) FILTER (product_id IS NOT NULL) AS entry_product_id
FROM (SELECT DISTINCT * EXCLUDE (drop_no) FROM landed_events)
WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, user_session
