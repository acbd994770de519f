-- The envelope-shaped records with the elements of their benefit array.
SELECT response_id, position AS product_position, insurer,
       if(json_type(record, '$.code') = 'VARCHAR', record ->> '$.code', NULL) AS code, price_cents,
       if(
           json_type(record, '$.benefits.benefit') = 'OBJECT',
           [json_extract(record, '$.benefits.benefit')],
           json_extract(record, '$.benefits.benefit[*]')
       ) AS benefits
FROM ${quote_records}
WHERE shape = 'envelope'
