-- The event dimension after one merge. Generated ids are shown as null.
SELECT * EXCLUDE (loaded_at), false AS is_new FROM stored_dim_event
UNION ALL BY NAME
SELECT event_type, event_time, true AS is_new,
    year(event_time) AS year, month(event_time) AS month, day(event_time) AS day, dayofweek(event_time) AS day_of_week
FROM landed_events ANTI JOIN stored_dim_event USING (event_type, event_time)
GROUP BY ALL
