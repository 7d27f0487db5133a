-- The tonnes that leave and reach each city per month, matched or not.
WITH entries AS (
    SELECT 'loaded' AS kind, poi_depart AS poi, date_depart AS booked, tonnes FROM cargo_movements
    UNION ALL SELECT 'open', poi_depart, date_depart, quantity FROM build_voyages WHERE note = 'OPEN VOYAGE'
    UNION ALL SELECT DISTINCT ON (rec_id) 'lone load', poi_depart, date_depart, quantity FROM unmatched_loads
    UNION ALL SELECT 'discharged', poi_arrive, date_arrive, tonnes FROM cargo_movements
    UNION ALL SELECT DISTINCT ON (rec_id) 'lone discharge', poi_arrive, date_arrive, quantity FROM unmatched_discharges
)
SELECT lo_country_code AS country, lo_city_code AS city, date_trunc('month', booked)::DATE AS port_month,
    coalesce(sum(tonnes) FILTER (kind = 'loaded'), 0)::DECIMAL(28, 3) AS loaded_tonnes,
    coalesce(sum(tonnes) FILTER (kind = 'open'), 0)::DECIMAL(28, 3) AS open_tonnes,
    coalesce(sum(tonnes) FILTER (kind = 'lone load'), 0)::DECIMAL(28, 3) AS unmatched_load_tonnes,
    coalesce(sum(tonnes) FILTER (kind = 'discharged'), 0)::DECIMAL(28, 3) AS discharged_tonnes,
    coalesce(sum(tonnes) FILTER (kind = 'lone discharge'), 0)::DECIMAL(28, 3) AS unmatched_discharge_tonnes,
    coalesce(sum(if(contains(kind, 'discharge'), -tonnes, tonnes)), 0)::DECIMAL(28, 3) AS net_tonnes
FROM entries
LEFT JOIN places USING (poi)
GROUP BY ALL
