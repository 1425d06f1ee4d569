-- Each user's busiest minute and hour.
WITH spans AS (
    SELECT user_id, event_time,
        count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute,
        count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM (SELECT DISTINCT * EXCLUDE (drop_no) FROM landed_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY epoch_us(event_time))
)
SELECT user_id, count(*) AS events, max(in_minute) AS peak_minute, max(in_hour) AS peak_hour,
    first(event_time ORDER BY in_minute DESC, event_time) AS peak_minute_start
FROM spans
GROUP BY user_id
