SELECT product_type, list(product_id ORDER BY product_id) AS product_ids, count(*) AS id_count
FROM ${union_monetised_products}
GROUP BY ALL
