-- All products ranked by revenue and classed by cumulative share.
WITH products AS (
    SELECT product_id, sum(round(price * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id)
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND price > 0
    GROUP BY product_id
    HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER so_far AS place, sum(revenue_cents) OVER so_far AS cumulative,
        sum(revenue_cents) OVER () AS overall
    FROM products
    WINDOW so_far AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, place, cumulative / overall AS cumulative_share,
    CASE
        WHEN (cumulative - revenue_cents) * 100 < overall * 80 THEN 'A'
        WHEN (cumulative - revenue_cents) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
