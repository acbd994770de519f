SELECT product_type, product_id, bool_or(live_now) AS live_now
FROM (
    SELECT product_type, product_id, true AS live_now FROM links WHERE active = 1 AND product_type NOT LIKE '%Version'
    UNION ALL
    SELECT product_type, product_id, false FROM link_versions WHERE active = 1 AND created_at > TIMESTAMP '2024-02-21'
)
WHERE product_type <> 'Electricity' AND product_id IS NOT NULL
GROUP BY ALL
