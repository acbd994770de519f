-- Every committed change to a known product in the layout of the details, with its exact times.
SELECT change_id, strftime(c.updated_at, '%Y-%m-%d') AS updated_at, product_type, provider_name AS provider,
       product_name,
       field_name AS changes, new_value, previous_value,
       coalesce(strftime(c.scheduled_at, '%Y-%m-%d %H:%M'), '') AS scheduled_at,
       strftime(c.updated_at, '%Y-%m-%d %H:%M:%S') AS added_to_admin, '2024-04-24 09:00' AS run_timestamp,
       provider_id, product_group_id, product_group_name, product_id, product_page_link,
       c.updated_at AS changed_at, c.scheduled_at AS due_at
FROM ${committed_changes} c
JOIN ${clean_serialized_values} ON change_id = c.id
JOIN products USING (product_type, product_id)
JOIN ${product_page_urls} USING (product_type, product_id)
