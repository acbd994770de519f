SELECT row_number() OVER (
           ORDER BY product_type, provider, product_name, gts_live DESC, pageviews_7_days DESC, product_id, page_link,
           page_last_updated
       ) AS position, *
FROM (
    SELECT product_type, product_id, provider, product_name, changed_fields, page_link, page_author,
           if(active = 1, 'yes', 'no') AS gts_live, coalesce(pageviews_7_days, 0) AS pageviews_7_days, page_last_updated
    FROM ${pages_to_edit}
    LEFT JOIN (
        SELECT DISTINCT product_type, product_id, active FROM links WHERE active = 1) USING (product_type, product_id
    )
    LEFT JOIN ${pageviews_by_channel} ON 'https://example.com' || page = page_link
)
