-- Distinct users in the 1, 7 and 28 days that end with each date.
WITH days AS (
    SELECT DISTINCT user_id, event_time::DATE AS active_on
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS event_date FROM days
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM calendar LEFT JOIN days ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
