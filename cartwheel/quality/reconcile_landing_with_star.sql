-- Landed rows and stored facts compared as bags, per day.
WITH landed AS (
    SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session FROM landed_events
), stored AS (
    SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session
    FROM stored_fact_price
    JOIN stored_dim_event USING (event_id) JOIN stored_dim_brand USING (brand_id) JOIN stored_dim_user USING (user_sk)
), sides AS (
    SELECT event_time, 'both' AS side FROM (FROM landed INTERSECT ALL FROM stored)
    UNION ALL SELECT event_time, 'landed' FROM (FROM landed EXCEPT ALL FROM stored)
    UNION ALL SELECT event_time, 'stored' FROM (FROM stored EXCEPT ALL FROM landed)
)
SELECT event_time::DATE AS event_date, count(*) FILTER (side = 'both') AS matched,
    count(*) FILTER (side = 'landed') AS only_landed, count(*) FILTER (side = 'stored') AS only_stored
FROM sides
GROUP BY ALL
