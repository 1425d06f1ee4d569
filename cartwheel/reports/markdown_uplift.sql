-- Per category, the rate of purchases per view on marked-down days against that on regular days.
WITH days AS (
    SELECT category_id, product_id, min(round(price * 100)::BIGINT) AS cents,
        count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM stored_fact_price JOIN stored_dim_event USING (event_id)
    WHERE event_type IN ('view', 'purchase') AND price > 0
        AND event_time IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY category_id, product_id, event_time::DATE
), marked AS (
    SELECT *, cents * 100 <= 95 * median(cents) OVER (PARTITION BY category_id, product_id) AS down FROM days
), products AS (
    SELECT category_id, sum(views) AS all_views,
        sum(views) FILTER (down) AS down_views, sum(purchases) FILTER (down) AS down_purchases,
        sum(views) FILTER (NOT down) AS usual_views, sum(purchases) FILTER (NOT down) AS usual_purchases
    FROM marked
    GROUP BY category_id, product_id
)
SELECT category_id, count(*) AS products,
    sum(down_views)::BIGINT AS markdown_views, sum(down_purchases)::BIGINT AS markdown_purchases,
    sum(usual_views)::BIGINT AS regular_views, sum(usual_purchases)::BIGINT AS regular_purchases,
    sum(down_purchases * usual_views / all_views) / nullif(sum(usual_purchases * down_views / all_views), 0) AS uplift
FROM products
WHERE down_views > 0 AND usual_views > 0
GROUP BY category_id
