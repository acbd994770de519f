-- The name-matched worklist of the enclosing statement's `chosen_changes`, which carry gts_live.
SELECT product_type, provider, product_name, changed_fields, page_link,
       string_agg(DISTINCT page_author, ',' ORDER BY page_author) AS page_author, gts_live,
       page_last_updated, '2024-04-24 09:00' AS run_time
FROM ${page_listings_report}
JOIN (
    SELECT product_type, provider, product_name, gts_live,
           string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name) AS changed_fields
    FROM chosen_changes
    GROUP BY ALL
) USING (product_type, provider, product_name)
WHERE recency = 3
GROUP BY ALL
