-- Product sets that at least 3 orders, and 1 in 10,000 of all orders, hold.
WITH RECURSIVE lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_sk, event_time) AS basket, product_id
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND product_id IS NOT NULL
), all_orders AS (
    SELECT count(DISTINCT basket) FROM lines
), subsets AS (
    SELECT basket, [product_id] AS product_ids FROM lines
    UNION ALL
    SELECT basket, list_append(s.product_ids, product_id)
    FROM subsets s JOIN lines USING (basket)
    WHERE product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, product_id) >= 3
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count, count(*) / (FROM all_orders) AS support
FROM subsets
WHERE len(product_ids) >= 2
GROUP BY product_ids
HAVING count(*) * 10000 >= (FROM all_orders)
