SELECT d.* EXCLUDE (changed_at, due_at) REPLACE (deep.product_page_link AS product_page_link)
FROM (
    SELECT DISTINCT * EXCLUDE (change_id, previous_value)
    FROM ${described_changes}
    WHERE changed_at > TIMESTAMP '2024-04-01'
) d
SEMI JOIN ${monetised_change_worklist} USING (product_type, provider, product_name)
SEMI JOIN ${monetised_products} USING (product_type, product_id)
JOIN ${product_deep_urls} deep USING (product_type, product_id)
