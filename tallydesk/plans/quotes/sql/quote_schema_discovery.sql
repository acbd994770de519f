SELECT insurer, path, value_type, count(DISTINCT response_id) AS responses, count(*) AS occurrences,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ${document_nodes}
GROUP BY ALL
