SELECT page_link, page_last_updated, product_type, product_id, count(*) AS changes,
       count(DISTINCT field_name) AS fields,
       min(updated_at) AS first_change_at, (DATE '2024-04-24' - min(updated_at)::DATE)::INT AS days_behind
FROM (SELECT DISTINCT page_link, page_last_updated, product_type, product_id FROM ${page_listings_report})
JOIN ${committed_changes} USING (product_type, product_id)
WHERE page_link IS NOT NULL AND updated_at > page_last_updated
GROUP BY ALL
