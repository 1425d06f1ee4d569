-- Row counts of landing, the staged event keys and the star.
SELECT 'landed_events' AS table_name, count(*) AS row_count FROM landed_events
UNION ALL SELECT 'staging_dim_event', count(*) FROM (SELECT DISTINCT event_type, event_time FROM landed_events)
UNION ALL SELECT 'stored_dim_event', count(*) FROM stored_dim_event
UNION ALL SELECT 'stored_dim_product', count(*) FROM stored_dim_product
UNION ALL SELECT 'stored_dim_category', count(*) FROM stored_dim_category
UNION ALL SELECT 'stored_dim_brand', count(*) FROM stored_dim_brand
UNION ALL SELECT 'stored_dim_user', count(*) FROM stored_dim_user
UNION ALL SELECT 'stored_fact_price', count(*) FROM stored_fact_price
