SELECT c.provider, c.product_type, c.product_name,
       CASE count(p.product_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       count(p.product_id) AS candidates,
       if(count(p.product_id) = 1, min(p.product_type), NULL) AS catalog_type,
       if(count(p.product_id) = 1, min(p.product_id), NULL) AS product_id,
       c.clicks, c.spend
FROM (
    SELECT provider, product_type, product_name, count(*) AS clicks, sum(spend)::DECIMAL(28, 2) AS spend
    FROM ${click_rows}
    GROUP BY ALL
) c
LEFT JOIN ${listable_types} t USING (product_type)
LEFT JOIN products p
    ON lower(p.provider_name) = c.provider AND p.product_name = c.product_name
    AND p.product_type = coalesce(t.base_type, c.product_type)
GROUP BY c.provider, c.product_type, c.product_name, c.clicks, c.spend
