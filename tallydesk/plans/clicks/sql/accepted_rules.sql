SELECT *
FROM report_rules
SEMI JOIN (SELECT * FROM ${report_rule_validation} WHERE accepted) USING (report_id, product_type)
