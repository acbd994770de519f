SELECT 'April 2024' AS period_label, product_type, provider, count(*) AS clicks,
       row_number() OVER (ORDER BY product_type NULLS FIRST, count(*) DESC, provider NULLS FIRST) AS position
FROM ${click_rows}
WHERE activity_date >= '2024-04-01' AND activity_date < '2024-04-24'
GROUP BY product_type, provider
