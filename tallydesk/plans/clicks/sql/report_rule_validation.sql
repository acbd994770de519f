SELECT report_id, product_type, provider, problem IS NULL AS accepted, problem
FROM (
    SELECT *, CASE
        WHEN mode IS NULL OR mode NOT IN ('product', 'type', 'regex') THEN 'bad_mode'
        WHEN metrics IS NULL OR len(metrics) = 0 OR list_unique(metrics) < len(metrics)
            OR NOT list_has_all(['Clicks', 'Apps', 'Spend'], metrics) THEN 'bad_metrics'
        WHEN mode = 'regex' AND (pattern = '' OR try(regexp_matches('', pattern)) IS NULL) THEN 'bad_pattern'
        WHEN mode = 'regex' AND (label IS NULL OR other_label IS NULL OR label = other_label) THEN 'bad_labels'
    END AS problem
    FROM report_rules
)
