SELECT month_start, provider, product_type,
       count(*) FILTER (NOT is_late) AS closed_clicks, sum(if(is_late, 0, spend))::DECIMAL(28, 2) AS closed_spend,
       count(*) FILTER (is_late) AS late_clicks, sum(if(is_late, spend, 0))::DECIMAL(28, 2) AS late_spend,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at > month_start + INTERVAL 1 MONTH + INTERVAL 9 HOUR AS is_late FROM ${click_rows})
GROUP BY ALL
HAVING bool_or(is_late)
