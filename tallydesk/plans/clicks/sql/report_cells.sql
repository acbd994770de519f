-- The cells of every month among the clicks of the enclosing statement's `period_clicks`.
WITH fed AS (
    SELECT r.*, c.month_start, c.activity_date, c.product_name, c.apps, c.spend,
           count(DISTINCT [c.product_name]) OVER (PARTITION BY c.month_start, r.report_id, r.product_type) AS name_count
    FROM period_clicks c
    JOIN ${accepted_rules} r ON c.provider = lower(r.provider) AND c.product_type = r.product_type
), blocks AS (
    SELECT *, product_type AS section, product_name AS product, false AS is_subtotal FROM fed WHERE mode = 'product'
    UNION ALL
    SELECT *, product_type, 'TOTAL', true FROM fed WHERE mode = 'type' OR (mode = 'product' AND name_count > 1)
    UNION ALL
    SELECT *, if(regexp_matches(product_name, pattern), label, other_label), 'TOTAL', true FROM fed WHERE mode = 'regex'
)
SELECT month_start, report_id, provider, product_type, section, product, is_subtotal, metric,
       activity_date AS report_date,
       sum(CASE metric WHEN 'Clicks' THEN 1 WHEN 'Apps' THEN apps ELSE spend END)::DECIMAL(28, 2) AS value
FROM (SELECT *, unnest(metrics) AS metric FROM blocks)
GROUP BY month_start, report_id, provider, product_type, section, product, is_subtotal, metric, ROLLUP (activity_date)
