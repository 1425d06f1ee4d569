-- Daily counts and amounts two hours before the last load and now.
WITH joined AS (
    SELECT event_time, event_type, price, greatest(f.loaded_at, e.loaded_at)
        <= (SELECT max(loaded_at) FROM stored_fact_price) - INTERVAL 120 MINUTE AS was_there
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
    WHERE event_time IS NOT NULL
)
SELECT event_time::DATE AS event_date, event_type, count(*) FILTER (was_there) AS facts_then, count(*) AS facts_now,
    coalesce(sum(price) FILTER (was_there), 0) AS amount_then, coalesce(sum(price), 0) AS amount_now
FROM joined
GROUP BY ALL
