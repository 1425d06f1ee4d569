-- The landed rows with a null join key.
WITH named AS (
    SELECT *, concat_ws(',',
        CASE WHEN event_time IS NULL THEN 'event_time' END,
        CASE WHEN event_type IS NULL THEN 'event_type' END,
        CASE WHEN brand IS NULL THEN 'brand' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN user_session IS NULL THEN 'user_session' END
    ) AS missing_keys
    FROM landed_events
)
SELECT *, missing_keys = 'brand' AS kept_by_bootstrap FROM named WHERE missing_keys <> ''
