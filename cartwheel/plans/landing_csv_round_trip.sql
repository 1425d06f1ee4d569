-- Landed events after the loader's null rule; nothing else may change.
SELECT * EXCLUDE (drop_no) REPLACE (
    CASE WHEN event_type NOT IN ('', 'NULL', 'null') THEN event_type END AS event_type,
    CASE WHEN brand NOT IN ('', 'NULL', 'null') THEN brand END AS brand,
    CASE WHEN user_session NOT IN ('', 'NULL', 'null') THEN user_session END AS user_session
)
FROM landed_events
