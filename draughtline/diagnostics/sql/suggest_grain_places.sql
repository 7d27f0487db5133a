-- Reported operations that the place directory doesn't allow, with the AIS calls that support them.
WITH reported AS (
    SELECT poi, side, count(*) AS reports, count(DISTINCT imo) AS ships, max(operation_date) AS last_operation
    FROM prepare_reports
    WHERE side IS NOT NULL AND poi IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM classify_cargo_calls c WHERE c.poi = r.poi AND if(side = 'LOAD', draught_rise, draught_drop))
        AS supporting_calls
FROM reported r
WHERE NOT EXISTS (
    SELECT 1 FROM place_cargo p
    WHERE p.poi = r.poi AND cmdty = 'R' AND contains(upper(loadunl), if(side = 'LOAD', 'L', 'U'))
)
