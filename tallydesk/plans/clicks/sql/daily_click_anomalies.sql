WITH counts AS (
    SELECT provider, activity_date, count(*) AS clicks FROM ${click_rows} WHERE provider IS NOT NULL GROUP BY ALL
), spine AS (
    SELECT provider, min(activity_date) AS first_day,
           unnest(range(min(activity_date), DATE '2024-04-24', INTERVAL 1 DAY))::DATE AS activity_date
    FROM counts
    GROUP BY provider
), days AS (
    SELECT provider, first_day, activity_date, coalesce(counts.clicks, 0) AS clicks,
           median(coalesce(counts.clicks, 0)::DOUBLE) OVER (
               PARTITION BY provider ORDER BY activity_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM spine
    LEFT JOIN counts USING (provider, activity_date)
)
SELECT provider, activity_date, if(clicks > baseline, 'spike', 'drop') AS kind, clicks, baseline
FROM days
WHERE activity_date >= first_day + 14 AND abs(clicks - baseline) >= 5
    AND (clicks > 2 * baseline OR 3 * clicks < baseline)
