WITH pointers (reference_name, target, id) AS (
    SELECT 'cms_entities.cms_page_id', 'page', cms_page_id FROM cms_entities
    UNION ALL SELECT 'cms_authors_pages.cms_page_id', 'page', cms_page_id FROM cms_authors_pages
    UNION ALL SELECT 'cms_entities.cms_component_entity_id', 'component', cms_component_entity_id FROM cms_entities
    UNION ALL SELECT 'cms_authors_pages.cms_author_id', 'name author', cms_author_id FROM cms_authors_pages
    UNION ALL SELECT 'cms_pages.updater_id', 'name user', updater_id FROM cms_pages
    UNION ALL SELECT 'cms_pages.cms_template_id', 'name template', cms_template_id FROM cms_pages
    UNION ALL SELECT 'link_versions.link_id', 'link', link_id FROM link_versions
    UNION ALL SELECT 'field_changes.product_id', 'product ' || product_type, product_id FROM field_changes
    UNION ALL SELECT 'links.product_id', 'product ' || product_type, product_id FROM links
), targets (target, id) AS (
    SELECT 'page', id FROM cms_pages
    UNION ALL SELECT 'component', id FROM cms_components
    UNION ALL SELECT 'name ' || kind, id FROM cms_names
    UNION ALL SELECT 'link', id FROM links
    UNION ALL SELECT 'product ' || product_type, product_id FROM products
), checked AS (
    SELECT p.*, p.target IS NULL OR p.id IS NULL AS is_null, NOT is_null AND t.id IS NULL AS is_dangling
    FROM pointers p
    LEFT JOIN targets t ON t.target = p.target AND t.id = p.id
)
SELECT reference_name, count(is_null) AS total_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (is_dangling) AS dangling_rows,
       count(DISTINCT (target, id)) FILTER (is_dangling) AS dangling_keys
FROM unnest([
    'cms_entities.cms_page_id', 'cms_authors_pages.cms_page_id', 'cms_entities.cms_component_entity_id',
    'cms_authors_pages.cms_author_id', 'cms_pages.updater_id', 'cms_pages.cms_template_id', 'link_versions.link_id',
    'field_changes.product_id', 'links.product_id'
]) audited (reference_name)
LEFT JOIN checked USING (reference_name)
GROUP BY ALL
