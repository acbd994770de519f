-- The snapshot loses nothing that the worklist shows, except for fractions of a second.
SELECT product_type, provider, product_name, changed_fields, page_link,
       string_agg(DISTINCT page_author, ',' ORDER BY page_author) AS page_author, 'tbc' AS gts_live,
       page_last_updated, '2024-04-24 09:00' AS run_time
FROM (SELECT * REPLACE (date_trunc('second', page_last_updated) AS page_last_updated) FROM ${page_listings_report})
JOIN (SELECT product_type, product_id, changed_fields FROM ${changed_fields_list}) USING (product_type, product_id)
WHERE recency = 3
GROUP BY product_type, product_id, provider, product_name, changed_fields, page_link, page_last_updated
