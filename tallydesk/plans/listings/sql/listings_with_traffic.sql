SELECT l.*, coalesce(COLUMNS('^pageviews_.*'), 0) AS "\0"
FROM ${page_listings_report} l
LEFT JOIN ${pageviews_by_channel} ON 'https://example.com' || page = page_link
