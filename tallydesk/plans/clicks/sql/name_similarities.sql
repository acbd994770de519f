-- The similarity of every unknown clicked name to every candidate, by brute force.
WITH names AS (
    SELECT product_name, trim(regexp_replace(lower(product_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name,
           list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM (SELECT product_name FROM activity UNION SELECT product_name FROM products)
)
SELECT c.provider, c.product_type, c.product_name, p.product_id,
       len(list_intersect(a.grams, b.grams)) / greatest(list_unique(a.grams || b.grams), 1) AS similarity
FROM ${clicks_matched_to_catalog} c
JOIN names a USING (product_name)
LEFT JOIN ${listable_types} t USING (product_type)
LEFT JOIN products p ON lower(p.provider_name) = c.provider AND p.product_type = coalesce(t.base_type, c.product_type)
LEFT JOIN names b ON b.product_name = p.product_name
WHERE c.status = 'unknown' AND c.provider IS NOT NULL AND c.product_type IS NOT NULL
