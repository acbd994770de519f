SELECT DISTINCT r.product_id, products.provider_name AS provider, products.product_name, d.page_last_updated, d.recency,
       d.page_link, author.name AS page_author, coalesce(updater.name, 'unknown') AS last_updater,
       template.name AS template_name, r.product_type
FROM ${component_product_references} r
JOIN ${listable_types} t USING (product_type)
JOIN ${page_directory} d USING (page_id)
JOIN cms_pages p ON p.id = r.page_id
LEFT JOIN products ON products.product_type = t.base_type AND products.product_id = r.product_id
LEFT JOIN cms_authors_pages credit ON credit.cms_page_id = r.page_id
LEFT JOIN cms_names author ON author.kind = 'author' AND author.id = credit.cms_author_id
LEFT JOIN cms_names updater ON updater.kind = 'user' AND updater.id = p.updater_id
LEFT JOIN cms_names template ON template.kind = 'template' AND template.id = p.cms_template_id
WHERE r.visible
