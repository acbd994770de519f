SELECT page_id, page_link, stale_on, 180 - age_days AS days_left, coalesce(COLUMNS('^pageviews_.*'), 0) AS "\0"
FROM ${page_directory}
JOIN cms_pages ON id = page_id
LEFT JOIN ${pageviews_by_channel} ON page = path
WHERE is_published = 1 AND recency = 3 AND stale_on <= DATE '2024-04-24' + 30
