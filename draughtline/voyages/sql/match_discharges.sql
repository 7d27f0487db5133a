-- The findings of each loading's first rule that has any. Next to a manual voyage only rule 1 is tried.
SELECT * EXCLUDE (arr_country, arr_city, rule_no)
FROM discharge_rule_findings
WHERE rule_no = 1 OR rec_id NOT IN (SELECT rec_id FROM apply_manual_voyages)
QUALIFY rule_no = min(rule_no) OVER (PARTITION BY rec_id)
