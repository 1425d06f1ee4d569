-- The ten longest stretches without an event, for each event type.
WITH gaps AS (
    SELECT event_type, event_time AS silent_from,
        lead(event_time) OVER (PARTITION BY event_type ORDER BY event_time) AS silent_until
    FROM (SELECT DISTINCT event_type, event_time FROM landed_events)
    WHERE event_type IS NOT NULL AND event_time IS NOT NULL
), lengths AS (
    SELECT *, epoch_us(silent_until) - epoch_us(silent_from) AS micros FROM gaps WHERE silent_until IS NOT NULL
)
SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY micros DESC, silent_from))::INT AS place,
    silent_from, silent_until, micros // 1000000 AS seconds
FROM lengths
QUALIFY place <= 10
