-- Facts by weekday, hour and event type.
WITH facts AS (
    SELECT dayofweek(event_time) * 24 + hour(event_time) AS cell, event_id, event_type
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
)
SELECT (cell // 24)::INT AS day_of_week, (cell - cell // 24 * 24)::INT AS hour_of_day,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(event_id) FILTER ((event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')) IS NOT TRUE) AS others
FROM range(168) hours (cell) LEFT JOIN facts USING (cell)
GROUP BY cell
