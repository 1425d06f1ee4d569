-- A new brand dimension, without its generated ids.
SELECT coalesce(brand, 'other') AS brand FROM landed_events GROUP BY 1
