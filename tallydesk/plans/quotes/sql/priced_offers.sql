-- The priced records of known insurers, with the search and destination of their request.
SELECT *, regexp_extract_all(request_url, '[?&]search=([^&#]*)', 1)[1] AS search_id,
       regexp_extract_all(request_url, '[?&]dest=([^&#]*)', 1)[1] AS destination
FROM ${quote_records}
WHERE insurer IS NOT NULL AND price_cents IS NOT NULL
