WITH by_id AS (SELECT product_type, provider, product_name, page_link FROM ${change_worklist}),
     by_name AS (SELECT product_type, provider, product_name, page_link FROM ${name_matched_change_worklist})
SELECT *, 'id_only' AS found_by FROM (FROM by_id EXCEPT FROM by_name)
UNION ALL
SELECT *, 'name_only' FROM (FROM by_name EXCEPT FROM by_id)
