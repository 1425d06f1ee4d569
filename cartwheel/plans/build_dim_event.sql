-- A new event dimension, without its generated ids.
SELECT event_type, event_time,
    year(event_time) AS year, month(event_time) AS month, day(event_time) AS day, dayofweek(event_time) AS day_of_week
FROM landed_events
GROUP BY ALL
