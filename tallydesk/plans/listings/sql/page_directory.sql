SELECT p.id AS page_id, 'https://example.com' || path AS page_link,
       coalesce(page_updated_at, published_at) AS page_last_updated,
       (DATE '2024-04-24' - page_updated_at::DATE)::INT AS age_days,
       if(page_updated_at IS NULL OR path ILIKE '/best%' OR age_days < 180, 3, 1) AS recency,
       if(path ILIKE '/best%', NULL, page_updated_at::DATE + 180) AS stale_on,
       (
           SELECT string_agg(DISTINCT n.name, ',' ORDER BY n.name)
           FROM cms_authors_pages a
           JOIN cms_names n ON n.kind = 'author' AND n.id = a.cms_author_id
           WHERE a.cms_page_id = p.id
       ) AS authors
FROM cms_pages p
