-- Repeated, redelivered and late events per drop.
WITH delivered AS (
    SELECT *, count(*) AS copies FROM landed_events GROUP BY ALL
), judged AS (
    SELECT drop_no, copies, event_time,
        (SELECT max(event_time) FROM landed_events l WHERE l.drop_no < d.drop_no) AS mark,
        drop_no > min(drop_no) OVER (
            PARTITION BY event_time, event_type, product_id, category_id, brand, price, user_id, user_session
        ) AS again
    FROM delivered d
)
SELECT drop_no, sum(copies)::BIGINT AS row_count, count(*) AS events, count(*) FILTER (again) AS redelivered,
    count(*) FILTER (NOT again AND event_time < mark) AS late,
    max((epoch_us(mark) - epoch_us(event_time)) // 1000000) FILTER (NOT again AND event_time < mark) AS max_late_seconds
FROM judged
GROUP BY drop_no
