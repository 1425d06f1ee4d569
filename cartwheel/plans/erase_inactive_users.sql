-- The user dimension without the ids and tokens of users who had no event in the last 90 days.
WITH activity AS (
    FROM (
        SELECT user_id, event_time FROM landed_events
        UNION ALL
        SELECT user_id, event_time
        FROM stored_fact_price JOIN stored_dim_event USING (event_id) JOIN stored_dim_user USING (user_sk)
    )
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), active AS (
    SELECT user_id FROM activity QUALIFY event_time >= max(event_time) OVER () - INTERVAL 90 DAY
), judged AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (FROM active) AS erased FROM stored_dim_user
)
SELECT user_sk, IF(erased, NULL, user_id) AS user_id, IF(erased, NULL, user_session) AS user_session, loaded_at, erased
FROM judged
