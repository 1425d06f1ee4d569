-- Each category's change in monthly revenue, split into volume, price, gained products and lost products.
WITH sales AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, category_id, product_id,
        count(*) AS units, sum(round(price * 100)::BIGINT) AS cents
    FROM stored_fact_price JOIN stored_dim_event USING (event_id)
    WHERE event_type = 'purchase' AND price > 0
        AND event_time IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3
), moved_on AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM sales
)
SELECT month_start, category_id,
    coalesce(sum(o.cents), 0)::BIGINT AS previous_cents,
    coalesce(sum(n.units * o.cents // o.units - o.cents), 0)::BIGINT AS volume_cents,
    coalesce(sum(n.cents - n.units * o.cents // o.units), 0)::BIGINT AS price_cents,
    coalesce(sum(n.cents) FILTER (o.cents IS NULL), 0)::BIGINT AS gained_cents,
    coalesce(-sum(o.cents) FILTER (n.cents IS NULL), 0)::BIGINT AS lost_cents,
    coalesce(sum(n.cents), 0)::BIGINT AS revenue_cents
FROM sales n FULL JOIN moved_on o USING (month_start, category_id, product_id)
WHERE month_start > (SELECT min(month_start) FROM sales) AND month_start <= (SELECT max(month_start) FROM sales)
GROUP BY month_start, category_id
