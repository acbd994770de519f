SELECT d.*,
       count(*) FILTER (c.activity_date < change_date) AS clicks_before,
       count(*) FILTER (c.activity_date > change_date) AS clicks_after,
       coalesce(sum(apps) FILTER (c.activity_date < change_date), 0)::BIGINT AS apps_before,
       coalesce(sum(apps) FILTER (c.activity_date > change_date), 0)::BIGINT AS apps_after
FROM (
    SELECT product_type, product_id, updated_at::DATE AS change_date, count(*) AS changes
    FROM ${committed_changes}
    SEMI JOIN products USING (product_type, product_id)
    GROUP BY ALL
) d
LEFT JOIN ${catalog_clicks} c
    ON c.product_type = d.product_type AND c.product_id = d.product_id AND abs(c.activity_date - change_date) <= 7
GROUP BY ALL
