WITH shown AS (
    SELECT base_type AS product_type, product_id, page_link, recency
    FROM ${page_listings_report}
    JOIN ${listable_types} USING (product_type)
    WHERE page_link IS NOT NULL
)
SELECT product_type, product_id, provider_name AS provider, product_name,
       count(DISTINCT links.id) AS live_links, count(DISTINCT page_link) AS stale_pages
FROM products
JOIN links USING (product_type, product_id)
LEFT JOIN shown USING (product_type, product_id)
WHERE active = 1 AND product_type IN (SELECT base_type FROM ${listable_types})
GROUP BY ALL
HAVING count(*) FILTER (recency = 3) = 0
