SELECT search_id, currency, count(*) AS offers, count(DISTINCT insurer) AS insurers, best_insurer, best_plan,
       min(price_cents) AS best_cents, min(price_cents) FILTER (insurer <> best_insurer) AS rival_cents
FROM (
    SELECT *, first_value(insurer) OVER cheapest AS best_insurer, first_value(plan) OVER cheapest AS best_plan
    FROM ${priced_offers}
    WHERE search_id <> ''
    WINDOW cheapest AS (PARTITION BY search_id, currency ORDER BY price_cents, response_id, position)
)
GROUP BY ALL
