-- Each call with missing and stale draughts taken from the neighbouring calls of its ship.
WITH sound AS (
    SELECT vessel, poi, date_arrive, date_depart, imo, dwt,
        if(draught_arrive > 0, draught_arrive, NULL) AS came, if(draught_depart > 0, draught_depart, NULL) AS went,
        (SELECT upper(string_agg(loadunl)) FROM place_cargo p WHERE p.poi = c.poi AND cmdty = '$commodity') AS letters
    FROM stream_upsert_port_calls c
    LEFT JOIN vessels USING (vessel)
    LEFT JOIN vessel_tonnage USING (imo)
),
neighbours AS (
    SELECT *,
        if(imo IS NOT NULL AND epoch(date_arrive - lag(date_depart) OVER track) BETWEEN 0 AND 80 * 86400,
            lag(went) OVER track, NULL) AS went_before,
        if(imo IS NOT NULL AND epoch(lead(date_arrive) OVER track - date_depart) BETWEEN 0 AND 80 * 86400,
            lead(came) OVER track, NULL) AS came_next
    FROM sound
    WINDOW track AS (PARTITION BY imo ORDER BY date_arrive, poi, vessel)
)
SELECT vessel, poi, date_arrive, imo, coalesce(came, went_before) AS draught_arrive,
    if(went IS NULL OR went = came AND came_next IS NOT NULL
        AND if(dwt < 10000, abs(went - came_next) >= 0.1, least(went, came_next) < 0.92 * greatest(went, came_next)),
        came_next, went) AS draught_depart,
    CASE
        WHEN contains(letters, 'U') AND if(dwt < 10000, went <= came - 0.1, went < 0.92 * came) THEN 'DISCHARGE'
        WHEN contains(letters, 'L') AND went > came THEN 'LOAD'
    END AS operation_before,
    CASE
        WHEN contains(letters, 'U')
            AND if(dwt < 10000, draught_depart <= draught_arrive - 0.1, draught_depart < 0.92 * draught_arrive)
            THEN 'DISCHARGE'
        WHEN contains(letters, 'L') AND draught_depart > draught_arrive THEN 'LOAD'
    END AS operation_after
FROM neighbours
