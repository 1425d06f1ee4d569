-- The landing table without null brands.
SELECT * REPLACE (coalesce(brand, 'other') AS brand) FROM landed_events
