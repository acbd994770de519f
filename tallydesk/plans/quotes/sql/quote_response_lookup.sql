SELECT id AS response_id, request_url, third_party_response FROM quote_responses WHERE id IN (27, 28, 29)
