-- Each event once.
SELECT DISTINCT * EXCLUDE (drop_no) FROM landed_events
