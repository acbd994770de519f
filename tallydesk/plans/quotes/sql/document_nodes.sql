-- Every value below the root of every JSON object, with its path.
WITH RECURSIVE nodes AS (
    SELECT response_id, insurer, created_at, NULL::VARCHAR AS path, false AS in_array, document AS node
    FROM ${classified_responses}
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT response_id, insurer, created_at,
           if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
           in_array OR json_type(node) = 'ARRAY', child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT *,
       CASE
           WHEN json_type(node) = 'VARCHAR' THEN 'string'
           WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE coalesce(lower(json_type(node)), 'null')
       END AS value_type
FROM nodes
WHERE path IS NOT NULL
