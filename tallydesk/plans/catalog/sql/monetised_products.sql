SELECT product_type, product_id, provider_id, provider_name AS provider, product_name, product_group_id,
       product_group_name, live_now
FROM products
JOIN ${union_monetised_products} USING (product_type, product_id)
