SELECT month_start, provider, sum(copies)::BIGINT AS reported_clicks, sum(copies - 1)::BIGINT AS extra_clicks,
       sum(spend * copies)::DECIMAL(28, 2) AS reported_spend, sum(spend * (copies - 1))::DECIMAL(28, 2) AS extra_spend
FROM (SELECT *, count(*) AS copies FROM ${click_rows} WHERE activity_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING max(copies) > 1
