WITH rules AS (SELECT lower(provider) AS provider, product_type FROM ${accepted_rules})
SELECT month_start, provider, product_type,
       if(provider IN (SELECT provider FROM rules), 'type_not_covered', 'no_report') AS reason,
       count(*) AS clicks, sum(spend)::DECIMAL(28, 2) AS spend
FROM ${click_rows}
ANTI JOIN rules USING (provider, product_type)
WHERE activity_date IS NOT NULL
GROUP BY month_start, provider, product_type
