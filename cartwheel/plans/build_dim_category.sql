-- A new category dimension.
SELECT category_id FROM landed_events GROUP BY ALL
