-- Of each fact, the copies from the load that stored it first.
SELECT *
FROM stored_fact_price
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY event_id, product_id, category_id, brand_id, user_sk, price)
