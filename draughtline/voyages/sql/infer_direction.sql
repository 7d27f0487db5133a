-- The direction that AIS shows for each report marked X.
SELECT rec_id, imo, poi, date_arrive,
    CASE
        WHEN bool_or(draught_depart < draught_arrive) THEN 'DISCHARGE'
        WHEN bool_or(draught_depart > draught_arrive) THEN 'LOAD'
        ELSE any_value(r.direction)
    END AS direction
FROM number_grain_reports r
LEFT JOIN enrich_port_calls USING (imo, poi, date_arrive)
WHERE upper(trim(r.direction, ' ')) = 'X'
GROUP BY rec_id, imo, poi, date_arrive
