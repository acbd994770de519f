WITH chosen_changes AS (SELECT *, 'tbc' AS gts_live FROM ${new_changes})
SELECT * FROM ${worklist_by_name}
