WITH spine AS (
    SELECT *, unnest(range(DATE '2024-03-01', DATE '2024-04-24', INTERVAL 1 DAY))::DATE AS report_date
    FROM ${accepted_rules}
), days AS (
    SELECT s.report_id, s.product_type, s.report_date,
           count(c.activity_id) AS clicks, coalesce(sum(c.spend), 0)::DECIMAL(28, 2) AS spend
    FROM spine s
    LEFT JOIN ${click_rows} c
        ON c.provider = lower(s.provider) AND c.product_type = s.product_type AND c.activity_date = s.report_date
    GROUP BY ALL
)
SELECT *,
       (sum(spend) OVER (PARTITION BY report_id, product_type, month(report_date) ORDER BY report_date))::DECIMAL(28, 2)
    AS month_spend
FROM days
