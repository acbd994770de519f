SELECT *,
       max(updated_at) OVER (ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
           AS cursor_time
FROM (
    SELECT id AS change_id, product_type, product_id, field_name, updated_at,
           (loaded_at + INTERVAL 15 HOUR - INTERVAL 1 MICROSECOND)::DATE + TIME '09:00' AS first_run
    FROM ${committed_changes}
    SEMI JOIN (SELECT * FROM ${page_listings_report} WHERE recency = 3) USING (product_type, product_id)
)
QUALIFY updated_at <= cursor_time
