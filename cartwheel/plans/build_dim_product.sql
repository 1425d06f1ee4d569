-- A new product dimension.
SELECT product_id FROM landed_events GROUP BY ALL
