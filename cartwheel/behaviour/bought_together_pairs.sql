-- Pairs of products that share two or more orders.
WITH lines AS (
    SELECT DISTINCT row(user_id, user_session, event_time) AS basket, product_id
    FROM landed_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
        AND user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM lines
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT basket) FROM lines) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
