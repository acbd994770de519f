-- Every record with its common leaves, its JSON and its response.
SELECT *, status AS shape,
       if(json_type(record, '$.plan') = 'VARCHAR', record ->> '$.plan', NULL) AS plan,
       if(
           json_type(record, '$.price.cents') IN ('BIGINT', 'UBIGINT')
               OR regexp_full_match(record -> '$.price.cents', '"[0-9]+"'),
           try_cast(record ->> '$.price.cents' AS BIGINT),
           NULL
       ) AS price_cents,
       if(json_type(record, '$.price.currency') = 'VARCHAR', record ->> '$.price.currency', NULL) AS currency
FROM (
    SELECT response_id, insurer, request_url, created_at, document, status,
           (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS record
    FROM ${classified_responses}
)
WHERE json_type(record) = 'OBJECT'
