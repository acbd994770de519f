SELECT product_type, provider, product_name, changed_fields, page_link, page_author, 'tbc' AS gts_live,
       page_last_updated, '2024-04-24 09:00' AS run_time
FROM ${pages_to_edit}
