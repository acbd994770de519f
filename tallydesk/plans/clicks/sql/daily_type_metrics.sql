SELECT provider, product_type, month_start,
       row_number() OVER (PARTITION BY provider, product_type, month_start ORDER BY activity_date NULLS LAST)::INT
           AS row_pos,
       activity_date, activity_date IS NULL AS is_total, count(*) AS clicks, sum(spend)::DECIMAL(28, 2) AS spend
FROM ${click_rows}
WHERE activity_date IS NOT NULL
GROUP BY provider, product_type, month_start, ROLLUP (activity_date)
