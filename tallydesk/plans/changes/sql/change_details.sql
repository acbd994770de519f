SELECT * EXCLUDE (changed_at, due_at)
FROM (SELECT DISTINCT * EXCLUDE (change_id) FROM ${described_changes} WHERE changed_at > TIMESTAMP '2024-04-01')
SEMI JOIN ${pages_to_edit} USING (product_type, product_id)
