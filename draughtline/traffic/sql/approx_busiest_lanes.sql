-- The declared lanes with at least one in 2000 of the reports.
SELECT port, next_port, count(*) AS reports
FROM (SELECT upper(trim(port, ' ')) AS port, upper(trim(next_port, ' ')) AS next_port FROM agent_reports)
WHERE port NOT IN ('', 'TBN', 'N/A', 'TBA', 'TBC') AND next_port NOT IN ('', 'TBN', 'N/A', 'TBA', 'TBC')
GROUP BY port, next_port
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
