WITH chosen_changes AS (
    SELECT *, 'yes' AS gts_live FROM ${new_changes} SEMI JOIN ${monetised_products} USING (product_type, product_id)
)
SELECT * FROM ${worklist_by_name}
