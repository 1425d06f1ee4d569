-- Purchases, revenue and buyers by day, month, year and in total.
SELECT ['day', 'month', 'year', 'total'][1 + grouping(year) + grouping(month) + grouping(day)] AS level,
    year, month, day, count(*) AS purchases, coalesce(sum(price), 0) AS revenue, count(DISTINCT user_id) AS buyers
FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) LEFT JOIN stored_dim_user USING (user_sk)
WHERE event_type = 'purchase' AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY ROLLUP (year, month, day)
