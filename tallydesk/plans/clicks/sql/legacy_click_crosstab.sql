SELECT provider, activity_date AS report_date, product_type, product_name,
       grouping(activity_date) = 1 AS all_dates, grouping(product_type) = 1 AS all_products,
       count(*) AS clicks, sum(apps)::BIGINT AS apps, sum(spend)::DECIMAL(28, 2) AS spend
FROM ${click_rows}
WHERE activity_date >= '2024-04-01' AND activity_date < '2024-04-24' AND provider IS NOT NULL
GROUP BY provider, CUBE (activity_date, (product_type, product_name))
