SELECT product_type, product_id, page_link, count(*) AS changes, min(scheduled_at) AS next_due,
       string_agg(DISTINCT field_name, ', ' ORDER BY field_name) AS fields
FROM field_changes
JOIN (
    SELECT DISTINCT product_type, product_id, page_link
    FROM ${page_listings_report}
    WHERE recency = 3 AND page_link IS NOT NULL
) USING (product_type, product_id)
WHERE state = 'canceled' AND scheduled_at > TIMESTAMP '2024-04-24 09:00:00' AND product_type <> 'MppTab'
    AND field_name <> 'gts'
GROUP BY ALL
