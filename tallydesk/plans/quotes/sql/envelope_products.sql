SELECT * EXCLUDE (benefits),
       [
           if(json_type(benefit, '$.name') = 'VARCHAR', json_extract_string(benefit, '$.name'), NULL)
           FOR benefit IN benefits
           IF json_type(benefit) = 'OBJECT'
       ] AS benefit_names
FROM ${envelope_records}
