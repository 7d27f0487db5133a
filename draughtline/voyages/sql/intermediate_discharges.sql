-- Discharges abroad before each report's first arrival.
WITH firsts AS (
    SELECT DISTINCT ON (rec_id) *
    FROM (SELECT * FROM apply_manual_voyages UNION ALL SELECT * FROM match_discharges)
    ORDER BY rec_id, date_arrive, date_depart, poi_depart
)
SELECT rec_id, f.date_depart, f.poi_depart, c.date_arrive, c.poi AS poi_arrive,
    'FIND DISCHARGE BY ARR BETWEEN DEP AND 1ST ARR' AS note, c.country AS port_country, c.city AS port_city
FROM firsts f
JOIN prepare_reports r USING (rec_id)
JOIN classify_cargo_calls c USING (imo)
WHERE f.date_depart < c.date_arrive AND c.date_arrive < f.date_arrive
  AND unloads_grain AND draught_drop AND c.country <> r.port_country
