-- The brand dimension after merging drop by drop. Generated ids are shown as null.
SELECT brand_id, brand, NULL::INT AS added_in_drop FROM stored_dim_brand
UNION ALL
SELECT NULL, brand, drop_no
FROM (SELECT DISTINCT drop_no, brand FROM landed_events)
ANTI JOIN stored_dim_brand USING (brand)
QUALIFY drop_no = min(drop_no) OVER (PARTITION BY brand) OR brand IS NULL
