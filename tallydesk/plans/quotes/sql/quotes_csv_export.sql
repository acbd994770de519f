SELECT run_stamp, response_id, position, record ->> '$.plan' AS plan,
       record ->> '$.price.cents' AS price_cents, record ->> '$.price.currency' AS price_currency,
       record ->> '$.cover.medical' AS cover_medical, record ->> '$.cover.baggage.limit' AS cover_baggage_limit,
       record ->> '$.cover.baggage.insured' AS cover_baggage_insured, record ->> '$.extras' AS extras,
       record ->> '$.discount.code' AS discount_code, record ->> '$.discount.percent' AS discount_percent
FROM ${quote_records}
JOIN (
    VALUES ('20240318_0900', TIMESTAMP '2024-03-17 22:00:00'), ('20240424_0900', TIMESTAMP '2024-04-23 23:00:00')
) runs (run_stamp, instant) ON created_at <= instant
WHERE shape = 'quotes'
