-- The facts with the loads of 28 days before the last one, and earlier, folded into one.
WITH horizon AS (SELECT max(loaded_at) - INTERVAL 28 DAY FROM stored_fact_price),
folded AS (SELECT max(loaded_at) FROM stored_fact_price WHERE loaded_at <= (FROM horizon))
SELECT * REPLACE (CASE WHEN loaded_at <= (FROM horizon) THEN (FROM folded) ELSE loaded_at END AS loaded_at)
FROM stored_fact_price
