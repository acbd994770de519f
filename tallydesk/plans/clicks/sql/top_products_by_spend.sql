SELECT month_start, product_type,
       row_number() OVER (
           PARTITION BY month_start, product_type ORDER BY sum(spend) DESC, count(*) DESC, provider, product_name
       )::INT AS position,
       provider, product_name, count(*) AS clicks, sum(spend)::DECIMAL(28, 2) AS spend
FROM ${click_rows}
WHERE activity_date IS NOT NULL AND provider IS NOT NULL AND product_type IS NOT NULL AND product_name IS NOT NULL
GROUP BY month_start, product_type, provider, product_name
QUALIFY position <= 10
