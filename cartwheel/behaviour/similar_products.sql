-- Pairs of products whose audiences of five or more have a Jaccard similarity of at least a half.
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT user_id, product_id FROM landed_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING jaccard >= 0.5
