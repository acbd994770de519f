SELECT product_type, product_id, provider, product_name,
       string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name) AS changed_fields,
       max(updated_at) AS last_change_at
FROM ${new_changes}
GROUP BY ALL
