WITH slices (first_day, end_day, written_as_of) AS (
    VALUES (DATE '2024-02-01', DATE '2024-03-01', DATE '2024-03-31'),
           (DATE '2024-03-01', DATE '2024-04-01', DATE '2024-04-01'),
           (DATE '2024-04-01', DATE '2024-04-24', DATE '2024-04-24')
), seen AS (
    SELECT first_day, provider, product_type, count(*) AS clicks
    FROM slices
    JOIN ${click_rows}
        ON activity_date >= first_day AND activity_date < end_day AND loaded_at <= written_as_of + TIME '09:00'
    GROUP BY ALL
), fed AS (
    SELECT r.report_id, s.first_day, s.written_as_of, seen.clicks
    FROM (${accepted_rules} r JOIN slices s ON true)
    LEFT JOIN seen
        ON seen.first_day = s.first_day AND seen.provider = lower(r.provider) AND seen.product_type = r.product_type
    UNION ALL
    SELECT 'All', first_day, written_as_of, clicks FROM slices LEFT JOIN seen USING (first_day)
)
SELECT report_id, strftime(first_day, '%B %Y') AS period_label, written_as_of,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM fed
GROUP BY ALL
