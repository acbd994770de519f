SELECT product_type, sub_channel, grouping(product_type) = 1 AS all_types, grouping(sub_channel) = 1 AS all_channels,
       count(*) AS clicks, sum(apps)::BIGINT AS apps, sum(spend)::DECIMAL(28, 2) AS spend,
       avg(converted) AS conversion_rate, sum(spend)::DOUBLE / count(*) AS spend_per_click
FROM ${click_rows}
GROUP BY CUBE (product_type, sub_channel)
HAVING count(*) > 0
