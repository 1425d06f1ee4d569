-- The ten latest landed rows.
SELECT * FROM landed_events ORDER BY ALL DESC NULLS LAST LIMIT 10
