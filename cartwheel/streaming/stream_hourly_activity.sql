-- Counts and amounts per clock hour and event type.
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS events, coalesce(sum(price), 0) AS amount
FROM landed_events
WHERE event_time IS NOT NULL
GROUP BY ALL
