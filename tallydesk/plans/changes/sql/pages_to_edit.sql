SELECT product_type, product_id, provider, product_name, changed_fields, page_link, page_last_updated,
       string_agg(DISTINCT page_author, ',' ORDER BY page_author) AS page_author
FROM ${page_listings_report}
JOIN (
    SELECT product_type, product_id,
           string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name) AS changed_fields
    FROM ${new_changes}
    GROUP BY ALL
) USING (product_type, product_id)
WHERE recency = 3
GROUP BY ALL
