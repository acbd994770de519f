-- One row per view of a real page, with its channel.
SELECT split_part(page, '?', 1) AS page, activity_date,
       CASE
           WHEN sub_channel IN ('Search(Google)', 'Search(Bing)') THEN 'search'
           WHEN sub_channel IN ('Organic', 'Direct') THEN 'unpaid'
           WHEN sub_channel IS NOT NULL THEN 'paid'
       END AS channel
FROM activity
WHERE source = 'ga' AND NOT starts_with(page, '/gts')
