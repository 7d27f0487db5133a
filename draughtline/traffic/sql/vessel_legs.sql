-- Each two consecutive visits of a ship.
WITH visits AS (
    SELECT imo, poi, date_arrive AS began, max(date_depart) AS ended,
        CASE
            WHEN bool_or(draught_depart < draught_arrive) THEN 'DISCHARGED'
            WHEN bool_or(draught_depart > draught_arrive) THEN 'LOADED'
        END AS operation
    FROM enrich_port_calls
    WHERE imo IS NOT NULL
    GROUP BY imo, poi, date_arrive
)
SELECT imo, row_number() OVER track AS leg_no, ended AS date_depart, poi AS poi_depart,
    lead(began) OVER track AS date_arrive, lead(poi) OVER track AS poi_arrive,
    epoch(lead(began) OVER track - ended) / 3600 AS sea_hours,
    last_value(operation IGNORE NULLS) OVER track AS last_operation
FROM visits
WINDOW track AS (PARTITION BY imo ORDER BY began, poi)
QUALIFY poi_arrive IS NOT NULL
