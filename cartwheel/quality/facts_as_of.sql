-- The fact table two hours before its last load.
SELECT * FROM stored_fact_price
WHERE loaded_at <= (SELECT max(loaded_at) FROM stored_fact_price) - INTERVAL 120 MINUTE
