-- Every landed row with the number and start of its visit.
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
SELECT *, min(event_time) OVER (PARTITION BY user_id, visit_no) AS visit_start FROM numbered
UNION ALL BY NAME
SELECT * FROM landed_events WHERE user_id IS NULL OR event_time IS NULL
