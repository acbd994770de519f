SELECT activity_date, provider, product_type, product_name,
       count(*) AS clicks, sum(apps)::BIGINT AS apps, sum(spend)::DECIMAL(28, 2) AS spend
FROM ${click_rows}
WHERE activity_date IS NOT NULL
GROUP BY ALL
