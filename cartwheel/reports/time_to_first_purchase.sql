-- The Kaplan-Meier share of visitors who have bought within so many days of their first event.
WITH visitors AS (
    SELECT min(event_time::DATE) FILTER (event_type = 'purchase') AS bought,
        (coalesce(bought, max(max(event_time::DATE)) OVER ()) - min(event_time::DATE))::INT AS days
    FROM stored_fact_price JOIN stored_dim_event USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
), steps AS (
    SELECT days, (SELECT count(*) FROM visitors later WHERE later.days >= visitors.days) AS waiting,
        count(bought) AS first_purchases
    FROM visitors
    GROUP BY days
)
SELECT *, 1 - product(1 - first_purchases / waiting) OVER (ORDER BY days) AS share_bought FROM steps
