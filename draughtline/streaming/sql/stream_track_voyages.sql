-- The status of each reported departure with grain.
WITH departures AS (
    SELECT DISTINCT imo, date_depart
    FROM number_grain_reports
    WHERE upper(trim(direction, ' ')) = 'LOAD' AND imo IS NOT NULL AND date_depart IS NOT NULL
),
last_seen AS (SELECT imo, max(date_arrive) AS last_arrive FROM classify_cargo_calls GROUP BY imo),
discharges AS (SELECT imo, date_arrive, poi FROM classify_cargo_calls WHERE unloads_grain AND draught_drop)
SELECT v.imo, date_depart,
    CASE
        WHEN date_arrive IS NOT NULL THEN 'DISCHARGED'
        WHEN last_arrive > date_depart + INTERVAL 80 DAY THEN 'EXPIRED'
        ELSE 'OPEN'
    END AS status,
    date_arrive, poi AS poi_arrive
FROM departures v
LEFT JOIN last_seen USING (imo)
LEFT JOIN discharges d
    ON d.imo = v.imo AND date_arrive BETWEEN date_depart + INTERVAL 1 DAY AND date_depart + INTERVAL 80 DAY
QUALIFY row_number() OVER (PARTITION BY v.imo, date_depart ORDER BY date_arrive, poi) = 1
