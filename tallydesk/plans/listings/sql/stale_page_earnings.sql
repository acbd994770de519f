SELECT p.id AS page_id, path, (DATE '2024-04-24' - page_updated_at::DATE)::INT AS age_days,
       count(*) FILTER (source = 'ga') AS views, count(*) FILTER (source = 'gts') AS clicks,
       coalesce(sum(converted) FILTER (source = 'gts'), 0)::BIGINT AS apps,
       coalesce(sum(earnings_per_e2e) FILTER (source = 'gts'), 0)::DECIMAL(28, 2) AS spend
FROM cms_pages p
LEFT JOIN (SELECT * FROM activity WHERE page IS NOT NULL) ON split_part(page, '?', 1) = path
WHERE is_published = 1 AND path NOT ILIKE '/best%' AND page_updated_at::DATE <= DATE '2024-04-24' - 180
GROUP BY ALL
