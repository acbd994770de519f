-- Every edge carries the score of its page through the iterations.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY page_link) AS products,
           count(*) OVER (PARTITION BY product_type, product_id) AS pages
    FROM (
        SELECT DISTINCT page_link, product_type, product_id, (1 + pageviews_7_days)::DOUBLE AS base
        FROM ${listings_with_traffic}
        WHERE page_link IS NOT NULL AND product_id IS NOT NULL
    )
), spread AS (
    SELECT *, 1 AS iteration, base AS page_score FROM edges
    UNION ALL
    SELECT * EXCLUDE (iteration, page_score, score), iteration + 1,
           0.15 * base + 0.85 * sum(score / pages) OVER (PARTITION BY page_link)
    FROM (
        SELECT *, sum(page_score / products) OVER (PARTITION BY product_type, product_id) AS score
        FROM spread
        WHERE iteration < 10
    )
)
SELECT product_type, product_id, pages, sum(page_score / products) AS score
FROM spread
WHERE iteration = 10
GROUP BY ALL
