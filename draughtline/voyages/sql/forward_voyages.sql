-- The manual, matched and intermediate rows that aren't false discharges.
SELECT * EXCLUDE (false_calls) FROM screened_discharges WHERE false_calls = 0
