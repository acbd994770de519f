SELECT report_id, product_type, product_name, mode, section, is_subtotal, count(*) AS clicks
FROM (
    SELECT r.*, c.product_name, unnest(if(mode = 'product', [false, true], [true])) AS is_subtotal,
           CASE
               WHEN mode <> 'regex' THEN r.product_type
               WHEN regexp_matches(product_name, pattern) THEN label
               ELSE other_label
           END AS section
    FROM ${click_rows} c
    JOIN ${accepted_rules} r ON c.provider = lower(r.provider) AND c.product_type = r.product_type
    WHERE activity_date IS NOT NULL
)
GROUP BY ALL
