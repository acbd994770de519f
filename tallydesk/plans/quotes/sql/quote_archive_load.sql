SELECT 'history' AS load_id, count(*) AS responses, min(id) AS lowest_id, max(id) AS highest_id
FROM quote_responses
HAVING count(*) > 0
