-- Each product's latest usable category, brand and price.
SELECT product_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    first(category_id ORDER BY event_time DESC, category_id DESC) FILTER (category_id IS NOT NULL) AS category_id,
    coalesce(first(brand ORDER BY event_time DESC, brand DESC) FILTER (brand <> 'other'), 'other') AS brand,
    first(price ORDER BY event_time DESC, price DESC) FILTER (price > 0) AS price
FROM landed_events
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY product_id
