-- Every response with its parsed document, its status and the elements of its record array.
WITH parsed AS (
    SELECT id AS response_id, request_url, created_at, third_party_response AS text,
           nullif(regexp_extract(request_url, '^[a-z]+://([^/?#:]+)', 1), '') AS insurer,
           if(json_valid(text), text, NULL)::JSON AS document,
           [
               {'name': shape[1], 'found': document -> shape[2]}
               FOR shape IN [
                   ['premiums', '$.premiums'], ['quotes', '$.quotes'],
                   ['envelope', '$.Envelope.Body.policyResponse.products.product']
               ]
               IF json_type(document, shape[2]) IN ('ARRAY', 'OBJECT')
           ][1] AS first_shape
    FROM quote_responses
)
SELECT *,
       CASE
           WHEN text IS NULL OR regexp_full_match(text, '\s*') THEN 'missing'
           WHEN document IS NULL THEN 'malformed'
           ELSE coalesce(first_shape.name, 'other')
       END AS status,
       if(json_type(first_shape.found) = 'OBJECT', [first_shape.found], json_extract(first_shape.found, '$[*]'))
           AS elements
FROM parsed
