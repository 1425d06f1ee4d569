-- The brand that buyers choose on their next day of buying in a category, for each brand they chose before.
WITH choices AS (
    SELECT user_id, category_id, event_time::DATE AS day, last(brand ORDER BY event_time, brand) AS to_brand
    FROM stored_fact_price
    JOIN stored_dim_event USING (event_id) JOIN stored_dim_brand USING (brand_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_type = 'purchase' AND brand <> 'other'
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY 1, 2, 3
), steps AS (
    SELECT lag(to_brand) OVER (PARTITION BY user_id, category_id ORDER BY day) AS from_brand, to_brand FROM choices
)
SELECT from_brand, to_brand, count(*) AS choices, count(*) / sum(count(*)) OVER (PARTITION BY from_brand) AS share
FROM steps
WHERE from_brand IS NOT NULL
GROUP BY from_brand, to_brand
