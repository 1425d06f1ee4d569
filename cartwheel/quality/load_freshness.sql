-- For each load of the fact table, how many whole hours its facts waited between happening and being loaded.
WITH waits AS (
    SELECT f.loaded_at, event_time, (epoch_us(f.loaded_at) - epoch_us(event_time)) // 3600000000 AS hours
    FROM stored_fact_price f JOIN stored_dim_event USING (event_id)
    WHERE event_time IS NOT NULL
), loads AS (
    SELECT loaded_at, count(*) AS facts, min(event_time) AS oldest_event, max(event_time) AS newest_event,
        list(hours ORDER BY hours) AS hours
    FROM waits
    GROUP BY loaded_at
)
SELECT * EXCLUDE (hours),
    hours[(facts * 50 + 99) // 100] AS median_wait_hours, hours[(facts * 99 + 99) // 100] AS p99_wait_hours
FROM loads
