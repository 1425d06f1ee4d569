-- Prices that are not positive or more than four times off their product's lower median.
WITH medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM stored_fact_price
    WHERE price > 0
    GROUP BY product_id
)
SELECT product_id, price, median_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN price > median_price THEN 'high' ELSE 'low' END AS reason,
    count(*) AS facts
FROM stored_fact_price LEFT JOIN medians USING (product_id)
WHERE product_id IS NOT NULL AND (price <= 0 OR price > median_price * 4 OR price < median_price / 4)
GROUP BY ALL
