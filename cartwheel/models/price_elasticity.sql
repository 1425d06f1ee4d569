-- The slope of log purchases on log price per category, with an intercept per product.
WITH weeks AS (
    SELECT category_id, product_id, min(price) AS lowest, ln(1 + count(*) FILTER (event_type = 'purchase')) AS y
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
    WHERE price > 0 AND category_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY category_id, product_id, date_trunc('week', event_time)
), deviations AS (
    SELECT category_id, product_id, ln(lowest) - avg(ln(lowest)) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM weeks
    WINDOW product AS (PARTITION BY category_id, product_id)
    QUALIFY min(lowest) OVER product < max(lowest) OVER product
)
SELECT category_id, count(DISTINCT product_id) AS products, count(*) AS observations,
    CASE WHEN abs(sum(dx * dy) / sum(dx * dx)) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) ELSE 0 END AS elasticity
FROM deviations
GROUP BY category_id
