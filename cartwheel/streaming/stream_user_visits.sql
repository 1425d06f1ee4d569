-- Every user's visits.
WITH spaced AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM landed_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT * EXCLUDE (pause), count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY event_time
    ) AS visit_no
    FROM spaced
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit_no
