-- Buyers, repeat buyers and the median days between purchases per category.
WITH days AS (
    SELECT DISTINCT user_id, category_id, event_time::DATE AS bought_on
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL AND category_id IS NOT NULL
), spaced AS (
    SELECT *, bought_on - lag(bought_on) OVER (PARTITION BY user_id, category_id ORDER BY bought_on) AS gap FROM days
)
SELECT category_id, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS gaps, median(gap) AS median_gap_days
FROM spaced
GROUP BY category_id
