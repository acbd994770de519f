SELECT insurer, count(*) AS responses, count(*) FILTER (copy > 1 AND records > 0) AS retries,
       count(*) FILTER (copy > 1 AND records = 0) AS empty_retries, max(copy) AS most_copies
FROM (
    SELECT *, if(request_url IS NULL, 1, row_number() OVER (PARTITION BY request_url, third_party_response)) AS copy
    FROM ${quote_response_validation} JOIN quote_responses ON id = response_id
)
GROUP BY ALL
