-- The true figures behind approx_pages_per_provider.
SELECT provider, month_start, count(*) AS clicks, count(DISTINCT split_part(page, '?', 1)) AS distinct_pages
FROM ${click_rows}
WHERE activity_date IS NOT NULL AND provider IS NOT NULL AND page IS NOT NULL
GROUP BY provider, ROLLUP (month_start)
