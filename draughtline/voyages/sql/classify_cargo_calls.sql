-- Every call with what its place handles and what its draughts show.
WITH handled AS (SELECT poi, upper(loadunl) AS letters FROM place_cargo WHERE cmdty = '$commodity')
SELECT
    vessel, imo, dwt, poi, lo_country_code AS country, lo_city_code AS city, region,
    date_arrive, date_depart, draught_arrive, draught_depart,
    EXISTS (SELECT 1 FROM handled WHERE handled.poi = c.poi AND contains(letters, 'L')) AS loads_grain,
    EXISTS (SELECT 1 FROM handled WHERE handled.poi = c.poi AND contains(letters, 'U')) AS unloads_grain,
    if(dwt < 10000, draught_depart <= draught_arrive - 0.1, draught_depart < 0.92 * draught_arrive) IS TRUE
        AS draught_drop,
    (draught_depart > draught_arrive) IS TRUE AS draught_rise
FROM enrich_port_calls c
LEFT JOIN vessel_tonnage USING (imo)
LEFT JOIN countries ON un_code = lo_country_code
