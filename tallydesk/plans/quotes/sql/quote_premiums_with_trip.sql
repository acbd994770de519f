SELECT response_id, position,
       if(json_type(document, '$.reference') = 'VARCHAR', document ->> '$.reference', NULL) AS quote_reference,
       if(json_type(document, '$.trip.destination') = 'VARCHAR', document ->> '$.trip.destination', NULL)
           AS trip_destination,
       if(
           regexp_full_match(document -> '$.trip.days', '-?[0-9]+|"[0-9]+"'),
           try_cast(document ->> '$.trip.days' AS BIGINT), NULL
       )
           AS trip_days,
       plan, price_cents,
       if(regexp_full_match(record -> '$.excess', '-?[0-9]+|"[0-9]+"'), try_cast(record ->> '$.excess' AS BIGINT), NULL)
           AS excess
FROM ${quote_records}
WHERE shape = 'premiums'
