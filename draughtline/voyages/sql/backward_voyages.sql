-- The findings of each discharge's first rule that has any. Next to a forward voyage only rule 1 is tried.
SELECT * EXCLUDE (depart_country, depart_city, rule_no)
FROM loading_rule_findings
WHERE rule_no = 1 OR rec_id NOT IN (SELECT rec_id FROM forward_voyages)
QUALIFY rule_no = min(rule_no) OVER (PARTITION BY rec_id)
