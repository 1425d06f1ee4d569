-- Daily totals per brand, computed from all facts at once.
SELECT event_time::DATE AS event_date, brand_id, count(*) AS facts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
    max(f.loaded_at) AS last_loaded_at
FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
