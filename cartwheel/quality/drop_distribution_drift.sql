-- How far each drop's mix of values is from that of the drop before.
WITH bands AS (
    SELECT *, list_filter([0, 1, 2, 5, 10, 20, 50, 100, 200, 500], lambda top: price <= top)[1] AS band
    FROM landed_events
), cells AS (
    SELECT drop_no,
        unnest(['event_type', 'brand', 'category_id', 'price_band', 'hour_of_day']) AS feature,
        unnest([
            event_type, brand, category_id::VARCHAR,
            CASE WHEN price > 500 THEN 'over 500' ELSE 'up to ' || band END, hour(event_time)::VARCHAR
        ]) AS value
    FROM bands
), drops AS (
    SELECT drop_no, count(*) AS size,
        lag(drop_no) OVER (ORDER BY drop_no) AS previous_drop, lag(count(*)) OVER (ORDER BY drop_no) AS previous_size
    FROM landed_events
    GROUP BY drop_no
), changes AS (
    SELECT d.drop_no, previous_drop, feature, value,
        count(*) FILTER (c.drop_no = d.drop_no) / size
            - count(*) FILTER (c.drop_no = previous_drop) / previous_size AS share_change
    FROM drops d JOIN cells c ON c.drop_no IN (d.drop_no, previous_drop)
    WHERE previous_drop IS NOT NULL
    GROUP BY d.drop_no, previous_drop, size, previous_size, feature, value
)
SELECT drop_no, previous_drop, feature, sum(abs(share_change)) OVER (PARTITION BY drop_no, feature) / 2 AS distance,
    value AS moved_value, share_change
FROM changes
QUALIFY row_number() OVER (PARTITION BY drop_no, feature ORDER BY abs(share_change) DESC, value DESC NULLS LAST) = 1
