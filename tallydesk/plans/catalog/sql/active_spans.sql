-- When each link was active for a product. The last version's span ends at infinity.
SELECT product_type, product_id, link_id, created_at AS active_from,
       lead(created_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY link_id ORDER BY created_at, id) AS active_to
FROM link_versions
QUALIFY active = 1 AND product_type IS NOT NULL AND product_id IS NOT NULL AND active_to > active_from
