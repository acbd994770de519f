-- The clicks that name exactly one product, under that product's key.
SELECT m.catalog_type AS product_type, m.product_id, c.activity_date, c.occurred_at, c.apps, c.spend
FROM ${click_rows} c
JOIN ${clicks_matched_to_catalog} m USING (provider, product_type, product_name)
WHERE m.status = 'matched'
