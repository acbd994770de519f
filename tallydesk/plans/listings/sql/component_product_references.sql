WITH types AS (
    SELECT DISTINCT cms_component_entity_id, product_type, base_type
    FROM cms_entities
    JOIN ${listable_types} ON published_content = product_type
    WHERE cms_component_prop_id IN (81, 381)
), ids AS (
    SELECT *,
           if(regexp_full_match(published_content, ' *[+-]?[0-9]+ *'), try_cast(published_content AS BIGINT), NULL)
               AS wanted
    FROM cms_entities
    WHERE cms_component_prop_id IN (83, 382) AND published_content IS NOT NULL
)
SELECT ids.id AS entity_id, types.product_type, cms_page_id AS page_id, cms_component_entity_id AS component_id,
       published_content AS content,
       CASE
           WHEN types.product_type IS NULL THEN 'no_type'
           WHEN wanted IS NULL THEN 'not_a_number'
           WHEN p.product_id IS NULL THEN 'unknown_product'
           ELSE 'ok'
       END AS status,
       p.product_id, coalesce(is_published = 1 AND hidden = 0, false) AS visible
FROM ids
LEFT JOIN types USING (cms_component_entity_id)
LEFT JOIN products p ON p.product_type = base_type AND p.product_id = wanted
LEFT JOIN cms_pages ON cms_pages.id = cms_page_id
LEFT JOIN cms_components ON cms_components.id = cms_component_entity_id
