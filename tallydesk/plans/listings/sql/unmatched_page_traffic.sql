SELECT page, if(page IN (SELECT path FROM cms_pages), 'unpublished', 'unknown') AS problem, COLUMNS('^pageviews_')
FROM ${pageviews_by_channel}
ANTI JOIN cms_pages ON path = page AND is_published = 1
