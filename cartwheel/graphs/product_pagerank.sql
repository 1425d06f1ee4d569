-- Weighted PageRank over consecutive views, after twenty steps.
WITH RECURSIVE views AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY user_id, user_session ORDER BY event_time, product_id) AS next
    FROM (
        SELECT DISTINCT user_id, user_session, event_time, product_id
        FROM landed_events
        WHERE event_type = 'view' AND product_id IS NOT NULL
            AND user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
    )
), edges AS (
    SELECT product_id, next, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS weight
    FROM views
    WHERE next <> product_id
    GROUP BY product_id, next
), nodes AS (
    SELECT product_id, count(*) OVER () AS n, count(*) FILTER (next <> product_id) = 0 AS dangling
    FROM views
    GROUP BY product_id
), scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT s.product_id, n, dangling, step + 1,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(CASE WHEN dangling THEN score ELSE 0 END) OVER () / n)
    FROM scores s LEFT JOIN (
        SELECT next, sum(score * weight) AS inflow FROM scores JOIN edges USING (product_id) GROUP BY next
    ) flows ON flows.next = s.product_id
    WHERE step < 20
)
SELECT product_id, score FROM scores WHERE step = 20
