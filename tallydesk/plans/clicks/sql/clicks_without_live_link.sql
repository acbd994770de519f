SELECT c.product_type, c.product_id, count(*) AS clicks, sum(spend)::DECIMAL(28, 2) AS spend,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM ${catalog_clicks} c
ANTI JOIN ${active_spans} s
    ON s.product_type = c.product_type AND s.product_id = c.product_id
    AND s.active_from <= c.occurred_at AND c.occurred_at < s.active_to
WHERE occurred_at IS NOT NULL
GROUP BY ALL
