-- The members of each weekly cohort who are active in later weeks.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, week, cohort_size
