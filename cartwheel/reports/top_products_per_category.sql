-- The five best sellers of each category and month.
WITH sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, category_id, product_id,
        count(*) AS units, coalesce(sum(price), 0) AS revenue
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, category_id,
    row_number() OVER (PARTITION BY month_start, category_id ORDER BY units DESC, product_id)::INT AS place,
    product_id, units, revenue
FROM sales
QUALIFY place <= 5
