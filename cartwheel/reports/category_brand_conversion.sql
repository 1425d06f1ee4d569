-- Viewing, carting and buying sessions by category, brand, both and overall.
SELECT ['category_brand', 'category', 'brand', 'total'][1 + grouping(category_id, brand)] AS level, category_id, brand,
    count(DISTINCT user_sk) FILTER (event_type = 'view') AS viewing,
    count(DISTINCT user_sk) FILTER (event_type = 'cart') AS carting,
    count(DISTINCT user_sk) FILTER (event_type = 'purchase') AS buying,
    buying / nullif(viewing, 0) AS conversion
FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_brand USING (brand_id)
WHERE event_type IN ('view', 'cart', 'purchase') AND category_id IS NOT NULL AND brand IS NOT NULL
GROUP BY CUBE (category_id, brand)
