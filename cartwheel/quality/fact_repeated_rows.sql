-- The facts that are stored more than once, and why.
SELECT event_id, product_id, category_id, brand_id, user_sk, price, count(*) AS copies,
    count(DISTINCT loaded_at) AS loads,
    CASE
        WHEN count(DISTINCT loaded_at) = 1 THEN 'within_load'
        WHEN product_id IS NULL OR category_id IS NULL OR price IS NULL THEN 'null_key'
        ELSE 'reinserted'
    END AS cause
FROM stored_fact_price
GROUP BY event_id, product_id, category_id, brand_id, user_sk, price
HAVING count(*) > 1
