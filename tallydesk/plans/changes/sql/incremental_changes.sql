SELECT id AS change_id, product_type, product_id, field_name, field_value, previous_field_value, scheduled_at,
       updated_at
FROM ${committed_changes}
WHERE updated_at > TIMESTAMP '2024-04-01'
