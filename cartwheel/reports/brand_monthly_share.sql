-- Each brand's monthly revenue, share and growth.
WITH monthly AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, brand, sum(price) AS revenue
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_brand USING (brand_id)
    WHERE event_type = 'purchase' AND price > 0 AND event_time IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, m.brand, m.revenue, m.revenue / sum(m.revenue) OVER (PARTITION BY m.month_start) AS share,
    p.revenue AS previous_revenue, m.revenue / p.revenue AS growth_factor
FROM monthly m LEFT JOIN monthly p ON p.brand = m.brand AND p.month_start + INTERVAL 1 MONTH = m.month_start
