SELECT page, count(*) FILTER (channel = 'search') AS pageviews_search,
       count(*) FILTER (channel = 'unpaid') AS pageviews_organic_direct,
       count(*) FILTER (channel = 'paid') AS pageviews_other_paid, count(*) AS pageviews_7_days
FROM ${page_views}
WHERE activity_date >= '2024-04-17'
GROUP BY ALL
