-- The user dimension after merging drop by drop. Generated ids are shown as null.
SELECT user_sk, user_id, user_session, NULL::INT AS added_in_drop FROM stored_dim_user
UNION ALL
SELECT NULL, user_id, user_session, drop_no
FROM (SELECT DISTINCT drop_no, user_id, user_session FROM landed_events)
ANTI JOIN stored_dim_user USING (user_id, user_session)
QUALIFY drop_no = min(drop_no) OVER (PARTITION BY user_id, user_session) OR user_id IS NULL OR user_session IS NULL
