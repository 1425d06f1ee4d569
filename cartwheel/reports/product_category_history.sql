-- Each product's categories as intervals of validity.
WITH instants AS (
    SELECT product_id, event_time AS valid_from, max(category_id) AS category_id
    FROM stored_fact_price JOIN stored_dim_event USING (event_id)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND stored_fact_price.category_id IS NOT NULL
    GROUP BY product_id, event_time
), changes AS (
    SELECT *, lag(category_id) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_category_id
    FROM instants
    QUALIFY category_id IS DISTINCT FROM previous_category_id
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    category_id, previous_category_id
FROM changes
