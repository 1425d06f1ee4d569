-- Purchases with their brand id and whether the star knows their user and product.
SELECT event_time, product_id, brand, price, user_id,
    (SELECT min(brand_id) FROM stored_dim_brand b WHERE b.brand = l.brand) AS brand_id,
    EXISTS (FROM stored_dim_user u WHERE u.user_id = l.user_id) AS known_user,
    EXISTS (FROM stored_dim_product p WHERE p.product_id = l.product_id) AS known_product
FROM landed_events l
WHERE event_type = 'purchase'
