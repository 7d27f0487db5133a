-- What each loading rule finds when nothing is excluded.
SELECT * EXCLUDE (rule_no) FROM loading_rule_findings
