SELECT month_start, product_type, provider, count(*) AS clicks
FROM ${click_rows}
WHERE activity_date IS NOT NULL
GROUP BY ALL
