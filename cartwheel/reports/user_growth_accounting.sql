-- Each week's active users by where they came from, and the users of the week before who stayed away.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM stored_fact_price JOIN stored_dim_event USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), states AS (
    SELECT week, CASE
        WHEN now.user_id IS NULL THEN 'lost'
        WHEN before.user_id IS NOT NULL THEN 'retained'
        WHEN week = min(week) OVER (PARTITION BY user_id) THEN 'new'
        ELSE 'returning'
    END AS state
    FROM weeks now FULL JOIN (SELECT user_id, week + 7 AS week FROM weeks) before USING (user_id, week)
)
SELECT week AS week_start, count(*) FILTER (state <> 'lost') AS active_users,
    count(*) FILTER (state = 'new') AS new_users, count(*) FILTER (state = 'retained') AS retained_users,
    count(*) FILTER (state = 'returning') AS returning_users, count(*) FILTER (state = 'lost') AS lost_users
FROM states
GROUP BY week
HAVING active_users > 0
