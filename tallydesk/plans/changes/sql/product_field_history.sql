WITH starts AS (
    SELECT *, row_number() OVER field > 1 AS follows, lag(field_value) OVER field AS value_before
    FROM ${committed_changes}
    WHERE product_id IS NOT NULL
    WINDOW field AS (PARTITION BY product_type, product_id, field_name ORDER BY updated_at, id)
    QUALIFY NOT follows OR value_before IS DISTINCT FROM field_value
)
SELECT change_id, product_type, product_id, field_name, new_value AS value, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_type, product_id, field_name ORDER BY updated_at, id) AS valid_to,
       follows AND value_before IS DISTINCT FROM previous_field_value AS chain_break
FROM starts
JOIN ${clean_serialized_values} ON change_id = id
