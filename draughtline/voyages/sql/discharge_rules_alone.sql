-- What each discharge rule finds when nothing is excluded.
SELECT * EXCLUDE (rule_no) FROM discharge_rule_findings
