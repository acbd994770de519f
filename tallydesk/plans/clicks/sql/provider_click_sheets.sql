WITH cells AS ${provider_click_report}
SELECT d.report_id, row_number() OVER (PARTITION BY d.report_id ORDER BY d.report_date NULLS LAST)::INT AS row_pos,
       coalesce(d.report_date::VARCHAR, 'TOTAL') AS row_label, list(coalesce(c.value, 0) ORDER BY l.column_pos) AS cells
FROM (SELECT DISTINCT report_id, report_date FROM cells) d
JOIN ${report_column_layout} l USING (report_id)
LEFT JOIN cells c
    ON c.report_id = l.report_id AND c.product_type = l.product_type AND c.section = l.section
    AND c.is_subtotal = l.is_subtotal AND c.metric = l.metric
    AND c.product IS NOT DISTINCT FROM l.product AND c.report_date IS NOT DISTINCT FROM d.report_date
GROUP BY d.report_id, d.report_date
