-- The cursors of the runs in the enclosing statement's `run_times (step, run_time)`, from empty logs.
WITH RECURSIVE reportable AS MATERIALIZED (
    SELECT *
    FROM ${committed_changes}
    SEMI JOIN (SELECT * FROM ${page_listings_report} WHERE recency = 3) USING (product_type, product_id)
), runs (step, run_time, cursor_before, cursor_after) AS (
    SELECT 0, NULL::TIMESTAMP, NULL::TIMESTAMP, TIMESTAMP '2024-04-01'
    UNION ALL
    SELECT t.step, t.run_time, r.cursor_after,
           greatest(r.cursor_after, (SELECT max(updated_at) FROM reportable WHERE loaded_at <= t.run_time))
    FROM runs r
    JOIN run_times t ON t.step = r.step + 1
)
SELECT run_time, cursor_before, cursor_after, c.*
FROM runs
LEFT JOIN reportable c ON c.updated_at > cursor_before AND c.loaded_at <= run_time
WHERE step > 0
