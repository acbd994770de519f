WITH monthly AS (
    SELECT month_start, product_type, provider, count(*) AS clicks
    FROM ${click_rows}
    WHERE activity_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.clicks / sum(m.clicks) OVER (PARTITION BY m.month_start, m.product_type) AS type_share,
       rank() OVER (PARTITION BY m.month_start, m.product_type ORDER BY m.clicks DESC)::INT AS type_rank,
       coalesce(p.clicks, 0) AS prior_clicks, m.clicks / p.clicks - 1 AS growth
FROM monthly m
LEFT JOIN monthly p
    ON p.month_start + INTERVAL 1 MONTH = m.month_start
    AND p.product_type IS NOT DISTINCT FROM m.product_type AND p.provider IS NOT DISTINCT FROM m.provider
