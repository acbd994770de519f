-- One row per click, with its measures.
SELECT *, lower(provider_name) AS provider, date_trunc('month', activity_date)::DATE AS month_start,
       coalesce(converted, 0) AS apps, coalesce(earnings_per_e2e, 0) AS spend
FROM activity
WHERE source = 'gts'
