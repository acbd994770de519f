SELECT strftime(month_start, '%B %Y') AS period_label, product_type, provider, count(*) AS clicks,
       row_number() OVER (
           PARTITION BY month_start ORDER BY product_type NULLS FIRST, count(*) DESC, provider NULLS FIRST
       ) AS position
FROM ${click_rows}
WHERE activity_date < '2024-03-10' OR activity_date >= '2024-05-01'
GROUP BY month_start, product_type, provider
