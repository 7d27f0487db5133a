-- Each ship's time between two arrivals, cut at its departure and at the ends of months.
WITH legs AS (
    SELECT l.*, coalesce(lag(l.date_arrive) OVER (PARTITION BY imo ORDER BY leg_no), first_arrival) AS began
    FROM vessel_legs l
    JOIN (SELECT imo, min(date_arrive) AS first_arrival FROM enrich_port_calls GROUP BY imo) USING (imo)
),
spans AS (
    SELECT imo, 'unknown' AS kind, began AS since, date_arrive AS until
    FROM legs WHERE date_depart IS NULL OR date_depart < began
    UNION ALL SELECT imo, 'port', began, least(date_depart, date_arrive) FROM legs WHERE date_depart >= began
    UNION ALL SELECT imo, coalesce(last_operation, 'unknown'), date_depart, date_arrive
    FROM legs WHERE date_depart >= began
),
pieces AS (
    SELECT imo, kind, opens, epoch(least(until, opens + INTERVAL 1 MONTH) - greatest(since, opens)) / 3600 AS spent
    FROM (
        SELECT *, unnest(range(date_trunc('month', since)::TIMESTAMP, until, INTERVAL 1 MONTH)) AS opens
        FROM spans WHERE since < until
    )
)
SELECT imo, opens::DATE AS activity_month,
    CASE
        WHEN dwt < 10000 THEN 'SHUTTLE' WHEN dwt < 35000 THEN 'HANDYSIZE' WHEN dwt < 60000 THEN 'HANDYMAX'
        WHEN dwt < 80000 THEN 'PANAMAX' WHEN dwt >= 80000 THEN 'CAPESIZE' ELSE 'UNKNOWN'
    END AS size_class,
    sum(if(kind = 'port', spent, 0)) AS port_hours, sum(if(kind = 'LOADED', spent, 0)) AS laden_hours,
    sum(if(kind = 'DISCHARGED', spent, 0)) AS ballast_hours, sum(if(kind = 'unknown', spent, 0)) AS unknown_hours
FROM pieces
LEFT JOIN vessel_tonnage USING (imo)
GROUP BY ALL
