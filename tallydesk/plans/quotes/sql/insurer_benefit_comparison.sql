SELECT insurer, lower(benefit_name) AS benefit, count(DISTINCT (response_id, product_position)) AS products,
       products / any_value(quoted) AS product_share, min(cap_amount) AS min_cap, max(cap_amount) AS max_cap,
       count(DISTINCT (response_id, product_position)) FILTER (cap_text = 'unlimited') AS unlimited_products
FROM ${envelope_benefits}
JOIN (SELECT insurer, count(*) AS quoted FROM ${envelope_products} GROUP BY ALL) USING (insurer)
WHERE benefit_name IS NOT NULL
GROUP BY insurer, benefit
