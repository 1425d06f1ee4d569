-- Groups of users that chains of shared tokens link.
WITH RECURSIVE pairs AS (
    SELECT user_id, user_session FROM landed_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, user_session FROM stored_dim_user WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM pairs a JOIN pairs b USING (user_session)
    WHERE user_session <> ''
), reach AS (
    SELECT user_id, user_id AS here FROM pairs
    UNION
    SELECT user_id, there FROM reach JOIN links USING (here)
)
SELECT user_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
