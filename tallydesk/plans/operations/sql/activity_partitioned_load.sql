SELECT activity_date, source,
       CASE WHEN activity_date IS NULL THEN 'no_date' WHEN source IS NULL THEN 'no_source' ELSE 'loaded' END AS outcome,
       count(*) AS row_count, coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28, 2) AS spend
FROM activity
GROUP BY ALL
