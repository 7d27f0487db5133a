-- AIS loadings that no published voyage covers, each with its first discharge.
WITH loadings AS (
    SELECT DISTINCT imo, date_depart, poi AS poi_depart, country AS origin
    FROM classify_cargo_calls
    WHERE loads_grain AND draught_rise AND imo IS NOT NULL AND date_depart IS NOT NULL
),
uncovered AS (SELECT * FROM loadings ANTI JOIN build_voyages USING (imo, date_depart, poi_depart)),
discharges AS (SELECT imo, date_arrive, poi, country FROM classify_cargo_calls WHERE unloads_grain AND draught_drop)
SELECT u.imo, date_depart, poi_depart, date_arrive, poi AS poi_arrive, origin, country AS destination
FROM uncovered u
LEFT JOIN discharges d
    ON d.imo = u.imo AND date_arrive BETWEEN date_depart + INTERVAL 1 DAY AND date_depart + INTERVAL 80 DAY
QUALIFY row_number() OVER (PARTITION BY u.imo, date_depart, poi_depart ORDER BY date_arrive, poi) = 1
