-- Every fact with the dimension values behind its ids.
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
    year, month, day, day_of_week, f.loaded_at
FROM stored_fact_price f
LEFT JOIN stored_dim_event USING (event_id)
LEFT JOIN stored_dim_brand USING (brand_id)
LEFT JOIN stored_dim_user USING (user_sk)
