-- A new user dimension, without its generated ids.
SELECT user_id, user_session FROM landed_events GROUP BY ALL
