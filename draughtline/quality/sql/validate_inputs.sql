-- How many rows fail each check of the input tables.
WITH grades AS (SELECT product_code FROM products UNION SELECT crude_code FROM crude_grades),
shared_names AS (SELECT name FROM port_aliases GROUP BY name HAVING count(*) > 1)
SELECT 'call_unknown_vessel' AS check_name, count(*) AS rows_checked,
    count(*) - count(*) FILTER (vessel IN (SELECT vessel FROM vessels)) AS rows_failed
FROM port_calls
UNION ALL
SELECT 'call_unknown_place', count(*), count(*) - count(*) FILTER (poi IN (SELECT poi FROM places)) FROM port_calls
UNION ALL
SELECT 'call_negative_stay', count(*), count(*) FILTER (date_depart < date_arrive) FROM port_calls
UNION ALL
SELECT 'call_repeated_key', count(*), count(*) - count(DISTINCT (vessel, poi, date_arrive)) FROM port_calls
UNION ALL
SELECT 'report_unknown_ship', count(*), count(*) - count(*) FILTER (imo IN (SELECT imo FROM vessels)) FROM agent_reports
UNION ALL
SELECT 'report_no_tonnage', count(*), count(*) - count(dwt) FROM agent_reports LEFT JOIN vessel_tonnage USING (imo)
UNION ALL
SELECT 'report_unknown_grade', count(*), count(*) - count(*) FILTER (grade IN (SELECT * FROM grades)) FROM agent_reports
UNION ALL
SELECT 'alias_repeated_name', count(*), count(*) FILTER (name IN (SELECT * FROM shared_names)) FROM port_aliases
UNION ALL
SELECT 'alias_unreachable', count(*), count(*) - count(*) FILTER (name = upper(trim(name, ' '))) FROM port_aliases
UNION ALL
SELECT 'place_no_region', count(*), count(*) - count(region)
FROM places
LEFT JOIN countries ON un_code = lo_country_code
