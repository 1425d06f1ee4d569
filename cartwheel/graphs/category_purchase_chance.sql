-- The chance of reaching a purchase from each category within twenty moves.
WITH RECURSIVE timed AS (
    SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id, user_session) AS bought_at
    FROM landed_events
    WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
), views AS (
    SELECT DISTINCT user_id, user_session, event_time, category_id, bought_at IS NOT NULL AS bought
    FROM timed
    WHERE event_type = 'view' AND category_id IS NOT NULL AND (bought_at IS NULL OR event_time <= bought_at)
), moves AS (
    SELECT category_id, bought,
        lead(category_id) OVER (PARTITION BY user_id, user_session ORDER BY event_time, category_id) AS next
    FROM views
), chances AS (
    SELECT category_id, count(*) AS transitions, 0::DOUBLE AS purchase_chance, 0 AS step FROM moves GROUP BY category_id
    UNION ALL
    SELECT c.category_id, c.transitions, avg(coalesce(n.purchase_chance, m.bought::INT)), c.step + 1
    FROM chances c JOIN moves m USING (category_id) LEFT JOIN chances n ON n.category_id = m.next
    WHERE c.step < 20
    GROUP BY c.category_id, c.transitions, c.step
)
SELECT category_id, transitions, purchase_chance FROM chances WHERE step = 20
