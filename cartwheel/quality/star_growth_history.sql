-- The size of every star table at each commit.
WITH loads (table_name, loaded_at) AS (
    SELECT 'stored_dim_event', loaded_at FROM stored_dim_event
    UNION ALL SELECT 'stored_dim_product', loaded_at FROM stored_dim_product
    UNION ALL SELECT 'stored_dim_category', loaded_at FROM stored_dim_category
    UNION ALL SELECT 'stored_dim_brand', loaded_at FROM stored_dim_brand
    UNION ALL SELECT 'stored_dim_user', loaded_at FROM stored_dim_user
    UNION ALL SELECT 'stored_fact_price', loaded_at FROM stored_fact_price
), cells AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS commit_no,
        unnest(['stored_dim_event', 'stored_dim_product', 'stored_dim_category', 'stored_dim_brand',
            'stored_dim_user', 'stored_fact_price']) AS table_name
    FROM (SELECT DISTINCT loaded_at FROM loads)
)
SELECT loaded_at, table_name, commit_no,
    (SELECT count(*) FROM loads l WHERE l.table_name = c.table_name AND l.loaded_at = c.loaded_at) AS rows_added,
    (SELECT count(*) FROM loads l WHERE l.table_name = c.table_name AND l.loaded_at <= c.loaded_at) AS rows_as_of
FROM cells c
