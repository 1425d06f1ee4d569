-- The ten most viewed products of each 24-hour window.
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, product_id
    FROM landed_events
    WHERE event_type = 'view' AND event_time IS NOT NULL AND product_id IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS place,
    product_id, count(*) AS views
FROM windowed
GROUP BY window_start, product_id
QUALIFY place <= 10
