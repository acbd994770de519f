SELECT response_id, product_position, benefit_position, insurer, code,
       if(json_type(benefit, '$.name') = 'VARCHAR', benefit ->> '$.name', NULL) AS benefit_name,
       if(json_type(benefit, '$.cap') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), benefit ->> '$.cap', NULL)
           AS cap_text,
       if(regexp_full_match(cap_text, '[0-9]+'), try_cast(cap_text AS BIGINT), NULL) AS cap_amount
FROM (
    SELECT *, (generate_subscripts(benefits, 1) - 1)::INT AS benefit_position, unnest(benefits) AS benefit
    FROM ${envelope_records}
)
WHERE json_type(benefit) = 'OBJECT'
