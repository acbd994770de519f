SELECT response_id, insurer, status,
       coalesce(len([element FOR element IN elements IF json_type(element) = 'OBJECT']), 0)::INT AS records
FROM ${classified_responses}
