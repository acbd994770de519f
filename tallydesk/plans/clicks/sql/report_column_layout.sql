SELECT c.report_id,
       row_number() OVER (
           PARTITION BY c.report_id
           ORDER BY c.product_type, c.is_subtotal, r.mode = 'regex' AND c.section = r.other_label,
                    c.product NULLS LAST, list_position(r.metrics, c.metric)
       )::INT AS column_pos,
       c.provider, c.product_type, c.section, c.product, c.is_subtotal, c.metric
FROM ${provider_click_report} c
JOIN report_rules r USING (report_id, product_type)
WHERE c.report_date IS NULL
