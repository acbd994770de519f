WITH run_times (step, run_time) AS (
    VALUES (1, TIMESTAMP '2024-04-08 09:00:00'), (2, TIMESTAMP '2024-04-16 09:00:00'),
    (3, TIMESTAMP '2024-04-24 09:00:00')
)
SELECT run_time, cursor_before, cursor_after,
       count(DISTINCT (product_type, product_id, field_name, new_value, previous_value, updated_at, scheduled_at))
           FILTER (id IS NOT NULL) AS changes,
       count(DISTINCT (product_type, product_id, page_link, page_last_updated)) FILTER (id IS NOT NULL) AS pages,
       pages > 0 AS notify
FROM ${replayed_runs}
LEFT JOIN ${clean_serialized_values} ON change_id = id
LEFT JOIN (SELECT * FROM ${page_listings_report} WHERE recency = 3) USING (product_type, product_id)
GROUP BY run_time, cursor_before, cursor_after
