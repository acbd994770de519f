SELECT * FROM field_changes WHERE state = 'updated' AND product_type <> 'MppTab' AND field_name <> 'gts'
