SELECT id AS change_id,
       replace(replace(regexp_replace(field_value, '--- ?', '', 'g'), chr(10), '; '), ''';', '') AS new_value,
       replace(replace(regexp_replace(previous_field_value, '--- ?', '', 'g'), chr(10), '; '), ''';', '')
           AS previous_value
FROM field_changes
