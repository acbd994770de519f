-- The committed changes after the initial cursor, with their product.
SELECT *, provider_name AS provider
FROM ${committed_changes}
JOIN products USING (product_type, product_id)
WHERE updated_at > TIMESTAMP '2024-04-01'
